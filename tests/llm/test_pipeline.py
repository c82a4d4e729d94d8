"""The corpus pipeline as a whole, on tables made here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "stone river quiet lamp garden seven window paper north silver bread cloud engine yellow marble".split()
SCHEMAS = {
    "documents": "doc_id long, source string, lang string, n_chars long, text string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "er", "ing"]) for _ in range(n))


def stored(spark, folder: str, **rows) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_stage_removes_its_cases_and_nothing_else(spark, scratch):
    footer = "all the pages of this site end with the same long line"
    texts = {i: f"{prose(i)}\n{footer}" for i in range(60)}
    # Made-up insults mark the toxic documents; only some of them are labelled.
    toxic = {i: f"{prose(i, 40)} you wretched nitwit {prose(i + 500, 10)}\n{footer}" for i in range(100, 150)}
    item = prose(900, 40)
    special = {200: texts[7], 201: texts[8].replace(" ", "  ", 3), 202: f"{prose(901)} {item} {prose(902)}", 203: None, 204: ""}
    documents = [(i, "site", None, len(x or ""), x) for i, x in (texts | toxic | special).items()]
    labels = [(i, 0) for i in range(60)] + [(i, 1) for i in range(100, 140)]
    tables = stored(spark, scratch, documents=documents, labels=labels, benchmark=[(1, item), (2, None), (3, "")])
    out = corpus_pipeline.run(spark, tables)
    assert out.where("NOT exact").count() == 0
    kept = {r["doc_id"]: len(r["piece_ids"] or []) for r in out.collect()}
    assert kept.keys() == {*range(60), 203}  # NULL and empty are one text
    alone = {r["doc_id"]: len(r["piece_ids"] or []) for r in corpus_pipeline.encode(
        spark, spark.createDataFrame([(i, "site", None, 0, prose(i)) for i in range(60)], SCHEMAS["documents"]), tables).collect()}
    assert {i: kept[i] for i in alone} == alone  # the footer is gone


@pytest.mark.parametrize("present", [[], ["documents"]])
def test_empty_tables(spark, scratch, present):
    rows = {name: [(1, None, None, None, None), (2, "a", "en", 3, "one")] for name in present}
    assert corpus_pipeline.run(spark, stored(spark, scratch, **rows)).count() == 2 * len(present)
