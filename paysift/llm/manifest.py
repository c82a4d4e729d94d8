"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Rows are leaves of one tree per group, in the order of a key; the roots of the groups
are the leaves of a tree above. A node is the digest of up to three children. The
store is addressed by content: it maps digests to their children, in packs of four
levels that hang under one node. Requests for leaves go down from the root by the
digits of their ranks, one pack at a time. On the way they collect the children that
they don't select, and at the leaf this list is reversed: it is what a reader needs to
get from the leaf to the root.

Digests are lower-case hex SHA-256; inputs are concatenated as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.llm import tables as t

CHILDREN = 3
# Levels of a pack, and so at most 3**4 nodes at its lowest level.
LEVELS = 4
PACK = CHILDREN**LEVELS
# Rows of packs that a task turns into proofs at once.
BATCH = 50

_STEPS = "array<struct<left:string,right:string>>"


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field's UTF-8 length, ``:`` and value, or ``-`` for NULL, one after the other."""
    def part(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, counted from 0 within each group by ``order`` (NULLs first).

    Rows are sorted over all partitions; each partition numbers its own, and the
    totals of earlier ones are added. So a group of any size spreads over many tasks.
    """
    keys = [group, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    placed = t.staged(placed, "ordered-rows").withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy(group, "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = t.staged(parts.select(F.col(group).alias("in_group"), F.col("part").alias("in_part"), "first", "before"), "parts")
    same = placed[group].eqNullSafe(parts["in_group"]) & (placed["part"] == parts["in_part"])
    return placed.join(t.small(parts), same).select(*rows.columns, (F.col("place") - F.col("first") + F.col("before")).alias("rank"))


def _height(n: Column) -> Column:
    """Levels above ``n`` nodes until one is left."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(40)), F.struct(n.cast("long").alias("n"), F.lit(0).alias("levels")), lambda s, _: F.when(
        s["n"] > 1, F.struct(F.floor((s["n"] + CHILDREN - 1) / CHILDREN).alias("n"), (s["levels"] + 1).alias("levels"))
    ).otherwise(s), lambda s: s["levels"])


@dataclass
class Trees:
    """``roots``: ``tree, height, digest``; ``packs``: ``digest`` of a node with the ``nodes`` some levels below it."""

    roots: DataFrame
    packs: DataFrame | None
    stages: int


_PACK = "tree long, rank long, height int, digest string, nodes array<struct<digest:string,children:array<string>>>"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            yield batch.slice(at, BATCH)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each run of nodes up to ``LEVELS`` levels, or until its tree ends."""
    schema = pa.schema([("tree", pa.int64()), ("rank", pa.int64()), ("height", pa.int32()), ("digest", pa.string()),
                        ("nodes", pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))])))])
    for part in _slices(batches):
        rows = []
        for row in part.to_pylist():
            level, nodes = [x["digest"] for x in row["run"]], []
            for _ in range(min(LEVELS, row["height"])):
                runs = [level[k:k + CHILDREN] for k in range(0, len(level), CHILDREN)]
                level = [_digest(*run) for run in runs]
                nodes += [{"digest": digest, "children": run} for digest, run in zip(level, runs)]
            rows.append({"tree": row["tree"], "rank": row["rank"], "height": max(0, row["height"] - LEVELS), "digest": level[0], "nodes": nodes})
        yield pa.RecordBatch.from_pylist(rows, schema)


def build(leaves: DataFrame) -> Trees:
    """The trees over ``leaves`` (``tree, rank, digest``), each a few levels at a time."""
    heights = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("n")).select("tree", _height(F.col("n")).cast("int").alias("height"))
    heights = t.staged(heights, "tree-heights")
    levels = heights.agg(F.coalesce(F.max("height"), F.lit(0))).first()[0]
    open_nodes = leaves.join(t.small(heights), "tree").select("tree", "rank", "height", "digest")
    roots, packs = open_nodes.where("height = 0"), None
    for _ in range(0, levels, LEVELS):
        runs = open_nodes.where("height > 0").groupBy("tree", F.floor(F.col("rank") / PACK).alias("rank")).agg(
            F.max("height").alias("height"), F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("run"))
        made = t.staged(runs.mapInArrow(_packed, _PACK), "packs")
        open_nodes = made.select("tree", "rank", "height", "digest")
        roots = roots.unionByName(open_nodes.where("height = 0"))
        packs = made.select("digest", "nodes") if packs is None else packs.unionByName(made.select("digest", "nodes"))
    roots = t.staged(roots.select("tree", "digest").join(heights, "tree"), "roots")
    return Trees(roots, packs and packs.dropDuplicates(["digest"]), -(-levels // LEVELS))


def _descended(schema: pa.Schema):
    """From a pack's top down to every requested node below it, with the path so far."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            out = []
            for row in part.to_pylist():
                children = {node["digest"]: node["children"] for node in row["nodes"]}
                for wanted in row["wanted"]:
                    digest, steps = row["digest"], []
                    for level in range(row["levels"] - 1, -1, -1):
                        run, digit = children[digest], wanted["rank"] // CHILDREN**level % CHILDREN
                        steps.append({"left": "".join(run[:digit]), "right": "".join(run[digit + 1:])})
                        digest = run[digit]
                    out.append({"tree": row["tree"], "rank": wanted["rank"], "digest": digest, "steps": row["steps"] + steps,
                                "above": row["above"] + row["levels"], "height": row["height"], "request": wanted["request"]})
            yield pa.RecordBatch.from_pylist(out, schema)

    return descend


def prove(trees: Trees, requests: DataFrame, path: DataFrame | None = None) -> DataFrame:
    """``tree, rank, digest, steps, request``: every requested leaf with the way down to it.

    ``requests`` has ``tree``, ``rank`` and a string ``request`` that comes back with the
    answer. ``steps`` lists the unselected children from the root down, those left and
    right of the way apart; it continues ``path`` (``tree, steps``), if given. Requests
    below the same node go down together.
    """
    start = trees.roots.select("tree", "height", "digest")
    start = start.join(path, "tree") if path is not None else start.withColumn("steps", F.array().cast(_STEPS))
    reached = start.select("tree", F.lit(0).cast("long").alias("rank"), "digest", "steps", F.lit(0).alias("above"), "height")
    done, levels = [], [LEVELS * k for k in range(trees.stages - 1, -1, -1)]
    sizes = requests.join(t.small(trees.roots.select("tree", "height")), "tree")
    alone = sizes.where("height = 0").drop("height").join(reached.select("tree", "digest", "steps"), "tree")
    done.append(alone.select("tree", "rank", "digest", "steps", "request"))
    for below in levels:  # so many levels lie between the packs of this stage and the leaves
        wanted = sizes.where(F.col("height") > below)
        if below:
            wanted = wanted.select("tree", F.floor(F.col("rank") / CHILDREN**below).alias("rank"), F.lit(None).cast("string").alias("request")).distinct()
        wanted = wanted.groupBy("tree", F.floor(F.col("rank") / PACK).alias("top")).agg(F.collect_list(F.struct("rank", "request")).alias("wanted"))
        here = reached.where(F.col("height") > below).withColumnRenamed("rank", "top").join(wanted, ["tree", "top"]).join(trees.packs, "digest")
        here = here.withColumn("levels", F.col("height") - F.col("above") - below)
        schema = pa.schema([("tree", pa.int64()), ("rank", pa.int64()), ("digest", pa.string()),
                            ("steps", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))),
                            ("above", pa.int32()), ("height", pa.int32()), ("request", pa.string())])
        went = here.mapInArrow(_descended(schema), f"tree long, rank long, digest string, steps {_STEPS}, above int, height int, request string")
        if below:
            reached = t.staged(went.drop("request"), "descent").unionByName(reached.where(F.col("height") <= below))
        else:
            done.append(went.select("tree", "rank", "digest", "steps", "request"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def siblings(steps: Column) -> Column:
    """The digests beside the way from leaf to root, level by level and left to right, as one text."""
    return F.array_join(F.transform(F.reverse(steps), lambda s: F.concat(s["left"], s["right"])), "")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with these siblings."""
    return F.aggregate(F.reverse(steps), leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def proofs(rows: DataFrame, group: str, order: str, digest: str = "digest") -> DataFrame:
    """Every row of ``rows`` as ``row`` with ``leaf``, ``subroot`` (of its group), ``root`` and ``steps`` (see :func:`prove`).

    Groups are ordered by their value, NULL first; within one, rows that are equal in
    ``order`` go by digest. ``rows`` should hold narrow columns only; they travel as JSON.
    """
    packed = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), t.whole_row(rows))
    packed = packed.select("group", "order", "digest", F.to_json("row").alias("request"))
    leaves = ranked(packed, "group", ["order", "digest", "request"])
    groups = t.staged(ranked(leaves.select("group", F.lit(0).alias("all")).distinct(), "all", ["group"]), "groups")
    number = groups.select(F.col("group").alias("named"), F.col("rank").alias("tree"))
    leaves = leaves.join(t.small(number), leaves["group"].eqNullSafe(number["named"])).select("tree", "rank", "digest", "request")
    leaves = t.staged(leaves, "leaves")
    trees = build(leaves.drop("request"))
    top_leaves = trees.roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), "digest")
    top = build(top_leaves)
    above = prove(top, top_leaves.select("tree", "rank", F.lit(None).cast("string").alias("request")))
    path = t.staged(above.select(F.col("rank").alias("tree"), "steps"), "paths-to-groups")
    found = prove(trees, leaves.select("tree", "rank", "request"), path)
    subroots, root = trees.roots.select("tree", F.col("digest").alias("subroot")), top.roots.select("digest").first()
    return found.join(t.small(subroots), "tree").select(
        F.from_json("request", rows.schema).alias("row"), F.col("digest").alias("leaf"), "subroot",
        F.lit(root and root[0]).alias("root"), "steps",
    )


def proven_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A proof for every document, and whether it still holds after every second text lost its line breaks."""
    docs = t.read(spark, tables, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    rows = docs.select(
        "doc_id", "source", leaf_digest(*fields, F.col("text")).alias("digest"),
        F.when(tampered, leaf_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))).alias("tampered"),
    )
    found = proofs(t.staged(rows, "digests"), "source", "doc_id")
    return found.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("steps")), 256).alias("proof_sha256"),
        folded(F.coalesce("row.tampered", "leaf"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
