"""Balanced contiguous shards from global prefix sums of text sizes.

Rows are put in order once, each partition sums its own sizes, and the totals
of the partitions (a few numbers each) give every partition its start. A row's
shard follows from where its bytes lie between the equal cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm import tables as t

SHARDS = 16


def byte_shards(rows: DataFrame, order: list[str], size: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shards are contiguous in the order of the columns ``order`` (NULLs first)
    and differ in total ``size`` by about one row. ``size`` must be positive.
    Rows equal in ``order`` keep their stored order, and a large group of them
    is spread over partitions. ``rows`` should hold narrow columns only; it must
    not have columns named ``part``, ``tie``, ``shard`` or ``slot``.
    """
    keys = [*order, "tie"]
    placed = t.staged(
        rows.withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .withColumn("part", F.spark_partition_id()),
        "ordered-sizes",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = (
        placed.groupBy("part").agg(F.sum(size).alias("part_bytes"), F.count(F.lit(1)).alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("first_byte"),
            F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("first_row"),
            F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"),
        )
    )
    so_far = Window.partitionBy("part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = 2 * (F.col("first_byte") + F.col("bytes_so_far")) - F.col(size)
    numbered = (
        placed.withColumns({"bytes_so_far": F.sum(size).over(so_far), "row_so_far": F.count(F.lit(1)).over(so_far)})
        .join(starts, "part")
        .withColumns({
            "shard": F.floor(middle * shards / (2 * F.col("all_bytes"))).cast("int"),
            "place": F.col("first_row") + F.col("row_so_far") - 1,
        })
        .select(*rows.columns, "shard", "place")
    )
    numbered = t.staged(numbered, "numbered-sizes")
    first = numbered.groupBy("shard").agg(F.min("place").alias("first_place"))
    return numbered.join(first, "shard").select(*rows.columns, "shard", (F.col("place") - F.col("first_place")).alias("slot"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, balanced by the bytes of its text.

    A document counts its UTF-8 bytes plus one; a NULL text has none. The
    checksum lets a writer confirm that a shard holds the text meant for it.
    """
    sizes = t.read(spark, tables, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return byte_shards(sizes, ["doc_id", "text_crc32", "size"], "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
