"""Preparation of a text corpus for training, stage by stage.

Each stage takes the documents its predecessor kept and returns a DataFrame that
is written before the next stage reads it. All stages but the last return the
columns of ``documents``. ``run(spark, tables)`` applies them in order to the
``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import decontamination, line_dedup, near_duplicates, pieces, toxicity
from paysift.llm.tables import read, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text isn't taken for toxic; learned from the labels of those present."""
    labelled = toxicity.labelled_texts(docs, read(spark, tables, "labels"))
    return toxicity.score_texts(docs, labelled).where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that much of their source repeats."""
    cleaned = line_dedup.drop_boilerplate(docs)
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return cleaned.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.find_leaks(docs, read(spark, tables, "benchmark")).where("size(items) = 0").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document with its piece ids and whether they decode to its text."""
    return pieces.encode_texts(docs).select("row.doc_id", "row.lang", "row.source", "piece_ids", "exact")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus of a folder of tables after all stages."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
