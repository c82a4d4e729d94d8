"""Exact quartiles of an integer column per key, without a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values that agree in all but their last 16 bits form a band. A 32-bit column has at
# most 65,536 bands with at most 65,536 distinct values each, which bounds both windows.
BAND_BITS = 16


def exact_quartiles(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: ``n`` values and their ``q1``, ``median`` and ``q3``.

    With the values in ascending order, the quartile ``p`` lies at position
    ``1 + p * (n - 1)``, between two positions on the line through both. NULL
    values don't count; a key without any value gives no row. Equal values are
    counted before the shuffle, so a key that holds much of the table is ranked
    band by band.
    """
    values = df.select(F.col(key).alias("key"), F.col(value).alias("value")).where("value IS NOT NULL")
    counts = values.groupBy("key", "value").agg(F.count(F.lit(1)).alias("copies"))
    counts = counts.withColumn("band", F.shiftright("value", BAND_BITS))

    by_band = Window.partitionBy("key").orderBy("band")
    bands = counts.groupBy("key", "band").agg(F.sum("copies").alias("in_band")).select(
        "key",
        "band",
        (F.sum("in_band").over(by_band) - F.col("in_band")).alias("below"),
        F.sum("in_band").over(Window.partitionBy("key")).alias("n"),
    )
    up_to = F.col("below") + F.sum("copies").over(Window.partitionBy("key", "band").orderBy("value"))
    # Equal values fill the positions from ``first`` up to ``after``, counted from 0.
    placed = counts.join(bands.withColumnRenamed("key", "k").withColumnRenamed("band", "b"),
                         F.col("key").eqNullSafe(F.col("k")) & (F.col("band") == F.col("b")))
    placed = placed.withColumn("after", up_to).withColumn("first", F.col("after") - F.col("copies"))

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("first") <= position) & (position < F.col("after")), F.col("value")))

    found = []
    for quarter in (1, 2, 3):
        position = F.floor(F.lit(quarter) * (F.col("n") - 1) / 4)
        found += [value_at(position).alias(f"low{quarter}"),
                  value_at(F.least(position + 1, F.col("n") - 1)).alias(f"high{quarter}")]

    def quartile(quarter: int) -> Column:
        low, high = F.col(f"low{quarter}").cast("double"), F.col(f"high{quarter}").cast("double")
        return low + (high - low) * (F.lit(quarter) * (F.col("n") - 1) % 4) / 4

    return placed.groupBy("key", "n").agg(*found).select(
        F.col("key").alias(key), "n",
        quartile(1).alias("q1"), quartile(2).alias("median"), quartile(3).alias("q3"),
    )
