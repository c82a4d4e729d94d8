"""Helpers shared by the text operators: reading, staging and carrying rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.sources import fs

LITTLE_DISK = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.parquet.compression.codec": "zstd"}


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared work folder and read back.

    Cuts the lineage, so a lost executor costs no recomputation, fixes values
    that depend on the row order of one run, and tells the planner the real
    size: a later join broadcasts the table only under
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return stage(df, name)[0]


def stage(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """As :func:`staged`, with the path, so that the caller can remove the table once nothing reads it any more."""
    path = fs.new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


@contextmanager
def little_disk(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark writes small tables and deletes a query's shuffle files as soon as the query ends.

    For steps that are written and read back: nothing reads their shuffle files again,
    which otherwise stay until the driver's garbage collection finds them unused.
    """
    before = {key: spark.conf.get(key) for key in LITTLE_DISK}
    try:
        for key, value in LITTLE_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct ``row``.

    Work columns stand beside the struct and so never clash with names in
    ``df``; ``select("row.*")`` gives the columns back.
    """
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, marked for a broadcast if it has at most ``rows`` rows; for narrow stored tables."""
    return F.broadcast(df) if df.count() <= rows else df
