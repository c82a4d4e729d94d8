"""Merkle proofs against trees built in one place, on small tables made here."""

from __future__ import annotations

import zlib
from hashlib import sha256

from paysift.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and, for each leaf, its siblings as (left, right) from the leaf up."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[k:k + 3] for k in range(0, len(level), 3)]
        for leaf, place in enumerate(at):
            run, digit = runs[place // 3], place % 3
            paths[leaf].append(("".join(run[:digit]), "".join(run[digit + 1:])))
            at[leaf] = place // 3
        level = [digest(*run) for run in runs]
    return level[0], paths


def expected(rows):
    def leaf(row, text):
        values = [row[0], row[2], row[3], row[4], text]
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([leaf(r, r[1]) for r in groups[name]]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    out = set()
    for name, top in zip(names, tops):
        for row, path in zip(groups[name], trees[name][1]):
            steps = path + top
            tampered = zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[1] is not None
            at = leaf(row, row[1].replace("\n", "") if tampered else row[1])
            for left, right in steps:
                at = digest(left, at, right)
            out.add((row[0], leaf(row, row[1]), trees[name][0], root, digest(*[a + b for a, b in steps]), at, at == root))
    return out


def test_proofs_match_trees_built_in_one_place(spark, tmp_path):
    sizes = {None: 4, "": 1, "a": 6600, "b": 100, "B": 28, "é": 3, "z": 2, "one": 1}
    rows, doc = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            doc += 7
            rows.append((doc, None if doc % 5 == 0 else f"text\n{doc}é" if doc % 3 else "", source, None if doc % 4 else "en", doc, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, digest string")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.proven_documents(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == expected(rows) and len(got) == len(rows)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(None, "a", "d1"), (None, "a", "d1"), (1, "a", "d2"), (1, "a", "d2"), (1, None, "d3")]
    table = spark.createDataFrame(rows, "id long, part string, digest string")
    got = manifest.proofs(table, "part", "id").select("row.*", "leaf", manifest.folded(manifest.F.col("leaf"), manifest.F.col("steps")).alias("to"), "root").collect()
    assert sorted(str((r["id"], r["part"], r["digest"])) for r in got) == sorted(map(str, rows))
    assert all(r["to"] == r["root"] and r["leaf"] == r["digest"] for r in got) and len({r["root"] for r in got}) == 1
    assert manifest.proofs(table.limit(0), "part", "id").count() == 0
