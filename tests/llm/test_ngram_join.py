"""Shingle components against all pairs, on small texts made here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paysift.llm import links, ngram_join

COLUMNS = "doc_id long, text string, a string"


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(rows):
    sets, parent = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                parent = [parent[j] if p == parent[i] else p for p in parent]
    ids = {}
    for (doc, *_), p in zip(rows, parent):
        ids[p] = min(ids.get(p, doc), doc)
    return {(r[0], len(s), ids[p]) for r, s, p in zip(rows, sets, parent)}


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[f"new{rng.random()}"], [], [words[at], "more"]])
    return words


def made_texts(seed):
    """Texts of all sizes with few and many edits, some with a long passage in common."""
    rng = random.Random(seed)
    vocabulary, texts = [f"w{i}" for i in range(60)], []
    passage = rng.choices(vocabulary, k=100)
    for size in [*range(1, 34), 50, 80, 120, 200]:
        base = rng.choices(vocabulary, k=size) + (passage if size in (20, 33) else [])
        texts += [" ".join(edited(base, n, rng)) for n in (0, 0, 1, 1, 2, 3, 5) for _ in range(2) if n < size]
    return texts


@pytest.mark.parametrize("room", [links.ROOM, 10])
def test_components_match_all_pairs(spark, room):
    texts = [*made_texts(room), None, None, "", " \n", "One two", "one\ttwo", "ONE TWO three FOUR", "É", "é"]
    rows = [(i, x, "x") for i, x in enumerate(texts)]
    got = ngram_join.shingle_components(spark.createDataFrame(rows, COLUMNS).repartition(5), room=room).collect()
    assert {tuple(r) for r in got} == expected(rows) and len(got) == len(rows)


def test_a_large_group_of_copies_in_blocks(spark):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(90)]
    rows = [(i, " ".join(edited(base, i % 6, rng)), None) for i in range(300)]
    got = ngram_join.shingle_components(spark.createDataFrame(rows, COLUMNS), room=30).collect()
    assert {tuple(r) for r in got} == expected(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "one two three", None), (5, "one two three", None), (5, "one two three", None), (None, "", None), (3, "x" * 3_000_000, None)]
    got = ngram_join.shingle_components(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(str, got)) == sorted(f"Row(doc_id={a}, n_shingles={n}, component_id={c})" for a, n, c in (
        (None, 1, 5), (5, 1, 5), (5, 1, 5), (None, 0, None), (3, 1, 3)))
    assert ngram_join.shingle_components(spark.createDataFrame([], COLUMNS)).count() == 0


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(f"word{i % 97} \n x" for i in range(500))
    whole = ngram_join.shingle_set(text)
    assert len(whole) == len(shingles(text))
    monkeypatch.setattr(ngram_join, "PIECE", 50)
    assert np.array_equal(ngram_join.shingle_set(text), whole)
