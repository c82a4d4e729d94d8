"""Continuous loads of export files as they land in a folder.

A Structured Streaming file source picks up new export files in arrival
(modification time) order; every file is read whole within one micro-batch,
though its splits are spread over tasks like any text scan. Each micro-batch
is loaded with the same plans as the batch loaders, in a ``foreachBatch``:

* salary exports (:func:`start_salary_loader`): strict per-file policy,
  accepted rows appended as Snappy Parquet, rejected files reported with their
  first invalid line and reason;
* staff-profile exports (:func:`start_profile_loader`): every line that
  converts is appended, the others go to a quarantine with their line number.

Progress lives in the checkpoint folder (offsets of the file source), and
every batch output is written through :mod:`paysift.streaming.batches`, so a
restart neither skips nor reloads a file. Lateness plays no role: a file that
lands months after its events loads like any other.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paysift.operators.lines import typed_columns
from paysift.plans.loader import accepted_rows, rejected_files, rejected_text_files
from paysift.plans.profiles import profile_line_checks
from paysift.schemas import EMPLOYEE_SALARY, STAFF_PROFILE
from paysift.sources.lines import numbered, with_place
from paysift.streaming.batches import read_batches, write_batch

REJECTED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_invalid", T.LongType()),
        T.StructField("first_bad_line", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("column", T.StringType()),
    ]
)


def nullable(schema: T.StructType) -> T.StructType:
    """The same columns, all nullable (as Parquet files store them)."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


# Spark's file source skips files that are older than the newest one seen by
# more than this. Archive tools and some stores write modification times of
# 1970, and such a file must load too, so no file can reach this age.
MAX_FILE_AGE = "36500000d"


def export_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of export lines from text files landing under ``landing``."""
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        "value",
    )


def load_salary_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output: str, rejected_output: str,
                      schema: T.StructType = EMPLOYEE_SALARY) -> None:
    """Load one micro-batch of whole salary export files with the strict policy."""
    report = rejected_files(batch, schema) if "line_no" in batch.columns else rejected_text_files(with_place(batch), schema)
    rejected = spark.read.schema(REJECTED_FILES_SCHEMA).parquet(write_batch(spark, report, rejected_output, batch_id))
    write_batch(spark, accepted_rows(batch, rejected, schema), output, batch_id)


def load_profile_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output: str, quarantine_output: str,
                       schema: T.StructType = STAFF_PROFILE) -> None:
    """Load one micro-batch of staff-profile export files, quarantining bad lines."""
    with nullcontext(batch) if "line_no" in batch.columns else numbered(with_place(batch)) as lines:
        checked = profile_line_checks(lines, schema)
        bad = checked.where(F.col("failure").isNotNull()).select(
            "source_file", "line_no", "value", "n_fields", F.col("failure.column").alias("column")
        )
        write_batch(spark, bad, quarantine_output, batch_id)
        good = checked.where(F.col("failure").isNull()).select(*typed_columns(F.col("fields"), schema))
        write_batch(spark, good, output, batch_id)


def _start(stream: DataFrame, process, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _lines(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    return export_file_stream(spark, source, max_files_per_trigger) if isinstance(source, str) else source


def start_salary_loader(spark: SparkSession, source: str | DataFrame, output: str, rejected_output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None,
                        schema: T.StructType = EMPLOYEE_SALARY) -> StreamingQuery:
    """Start loading salary exports as they arrive.

    ``source`` is the folder where the export files land, or a stream of their
    lines (``source_file, line_no, value``) with whole files in each batch.
    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``, for example
    ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``.
    """
    return _start(
        _lines(spark, source, max_files_per_trigger),
        lambda batch, batch_id: load_salary_batch(spark, batch, batch_id, output, rejected_output, schema),
        checkpoint,
        trigger,
    )


def start_profile_loader(spark: SparkSession, source: str | DataFrame, output: str, quarantine_output: str, checkpoint: str,
                         schema: T.StructType = STAFF_PROFILE, max_files_per_trigger: int | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start loading staff-profile exports as they arrive; ``source`` as in :func:`start_salary_loader`."""
    return _start(
        _lines(spark, source, max_files_per_trigger),
        lambda batch, batch_id: load_profile_batch(spark, batch, batch_id, output, quarantine_output, schema),
        checkpoint,
        trigger,
    )


def loaded_rows(spark: SparkSession, output: str, schema: T.StructType = EMPLOYEE_SALARY) -> DataFrame:
    """Every row a stream loader has written to ``output``, a Parquet table that can be read as any other."""
    return read_batches(spark, output, nullable(schema)).drop("batch_id")


def rejected_report(spark: SparkSession, rejected_output: str) -> DataFrame:
    """Every rejected file a salary stream loader has reported."""
    return read_batches(spark, rejected_output, REJECTED_FILES_SCHEMA).drop("batch_id")


def quarantined_lines(spark: SparkSession, quarantine_output: str) -> DataFrame:
    """Every line a profile stream loader has set aside."""
    return read_batches(spark, quarantine_output, QUARANTINE_SCHEMA).drop("batch_id")
