"""Outputs of ``foreachBatch`` sinks as plain Parquet tables, one folder per batch.

A micro-batch can run more than once: when the application stops after its
writes but before the stream records the batch as done, the restarted stream
replays the same batch id over the same input. A batch is therefore written
under ``<output>/_attempts``, which no reader looks into, and renamed to
``<output>/batch_id=<n>`` once complete. A replay that finds its batch in place
drops its own copy. So ``spark.read.parquet(output)`` gives every row once, with
the batch in the column ``batch_id``. The file system must rename folders
atomically, as HDFS and local disks do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paysift.sources import fs

_BATCH = "batch_id="


def write_batch(spark: SparkSession, df: DataFrame, output: str, batch_id: int) -> str:
    """Add one batch's rows to ``output`` unless they are there; returns the batch's folder.

    ``df`` is computed in either case: a stateful stream saves its state then.
    """
    base = output.rstrip("/")
    target, attempt = f"{base}/{_BATCH}{batch_id}", f"{base}/_attempts/{batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(attempt, compression="snappy")
    if fs.exists(spark, target):
        fs.remove(spark, attempt)
    else:
        fs.rename(spark, attempt, target)
    return target


def batch_ids(spark: SparkSession, output: str) -> list[int]:
    """The batches in ``output``, ascending, from one listing of the folder."""
    return sorted(int(n[len(_BATCH):]) for n in fs.list_names(spark, output) if n.startswith(_BATCH))


def read_batches(spark: SparkSession, output: str, schema: T.StructType, after: int | None = None) -> DataFrame:
    """The rows of all batches, or of those above ``after``, with their ``batch_id``."""
    base = output.rstrip("/")
    ids = batch_ids(spark, base)
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    paths = [base] if after is None and ids else [f"{base}/{_BATCH}{n}" for n in ids if after is not None and n > after]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", base).parquet(*paths)
