"""Export-line sources: text files with exact line numbers, and the CSV scan.

The loader works on a table of lines (``source_file``, ``line_no``,
``arrived_at``, ``value``). Such a table can be stored as it is, or built here
from raw export files with :func:`read_text_lines`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.operators.lines import non_empty
from paysift.sources import fs
from paysift.functions.csv_dialect import split_fields

# Above this many input blocks the block table is joined by a shuffle instead
# of being broadcast (one short row per block, so this is a few MB).
BROADCAST_BLOCKS_LIMIT = 200_000


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the export text files under ``path``, subfolders included, with their place in the scan.

    Columns: ``source_file``, ``block_start`` (byte offset of the input split),
    ``arrived_at`` (the file's modification time), ``value`` (the line without
    its terminator; LF, CRLF and CR all end a line) and ``rid``, an id that
    counts up by one from line to line of a split. Large files are split
    across tasks like any text scan.
    """
    return with_place(
        spark.read.option("recursiveFileLookup", "true").text(path).select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            "value",
        )
    )


def with_place(scan: DataFrame) -> DataFrame:
    """A scan of text files with ``rid`` (see :func:`text_scan`)."""
    return scan.withColumn("rid", F.monotonically_increasing_id())


def _numbered_copy(raw: DataFrame, path: str) -> DataFrame:
    """The lines of ``raw`` (see :func:`text_scan`) with their 1-based number within their file.

    A line's number is its position in its split plus the line count of the
    file's earlier splits. One aggregation counts lines per split; the offsets
    form a table with one row per split, joined back by broadcast while its
    checked size allows. Files never pass through one task whole, however large
    they are.

    ``raw`` is written to ``path`` first, so that counting and numbering see the
    same splits (a second scan could split files differently when the cluster's
    size changes). A line whose split is missing from the offsets fails the job
    rather than being dropped.
    """
    spark = raw.sparkSession
    raw.write.parquet(f"{path}/lines")
    lines = spark.read.schema(raw.schema).parquet(f"{path}/lines")
    splits = lines.groupBy("source_file", "block_start").agg(
        F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n")
    )
    up_to = Window.partitionBy("source_file").orderBy("block_start")
    splits = splits.select(
        "source_file", "block_start", (F.col("first_rid") - (F.sum("n").over(up_to) - F.col("n"))).alias("base")
    )
    splits.write.parquet(f"{path}/splits")
    splits = spark.read.schema(splits.schema).parquet(f"{path}/splits")
    if splits.count() <= BROADCAST_BLOCKS_LIMIT:
        splits = F.broadcast(splits)
    unmatched = F.raise_error(F.concat(F.lit("no line offset for a split of "), F.col("source_file")))
    return (
        lines.join(splits, ["source_file", "block_start"], "left")
        .where(F.when(F.col("base").isNull(), unmatched).otherwise(F.lit(True)))
        .select("source_file", (F.col("rid") - F.col("base") + F.lit(1)).alias("line_no"), "arrived_at", "value")
    )


@contextmanager
def numbered(raw: DataFrame) -> Iterator[DataFrame]:
    """A scan of text files as a lines table, readable within the ``with`` block.

    The copy of the lines that numbering needs is removed when the block ends.
    """
    path = fs.new_work_path(raw.sparkSession, "numbered-lines")
    try:
        yield _numbered_copy(raw, path)
    finally:
        fs.remove(raw.sparkSession, path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Export text files as a lines table: ``source_file, line_no, arrived_at, value``.

    The table reads a copy of the lines in the session's work folder, which
    stays. To have it removed after use, take ``numbered(text_scan(spark, path))``.
    """
    return _numbered_copy(text_scan(spark, path), fs.new_work_path(spark, "numbered-lines"))


def csv_scan(lines: DataFrame) -> DataFrame:
    """Split every non-empty export line into its text fields.

    No header handling, quoting, escaping or trimming: quotes and spaces stay
    in the text. Trailing empty fields are dropped; a line of only commas has
    no fields. Repeated lines keep their own rows.
    """
    return non_empty(lines).select("source_file", "line_no", split_fields("value").alias("fields"))


def csv_scan_files(spark: SparkSession, path: str) -> DataFrame:
    """:func:`csv_scan` over raw export files: ``source_file``, ``line_no``, ``fields``."""
    return csv_scan(read_text_lines(spark, path))
