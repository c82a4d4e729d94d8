"""Loading salary CSV exports into typed EmployeeSalary Parquet.

Input is a lines table (``source_file``, ``line_no``, ``value``), either stored
as such or read from raw files with :func:`paysift.sources.lines.read_text_lines`.
Each file is one export. A line is valid when it has exactly the schema's
four fields and each is an optional sign and ASCII digits within the 32-bit
(first three) or 64-bit (last) range; empty lines are skipped.

Two load policies:

* strict (:func:`csv_to_parquet`): a file holding any invalid line is
  rejected whole and reported with its first invalid line and the reason;
* quarantine (:func:`csv_to_parquet_quarantine`): every valid line loads and
  every invalid line is set aside with its reason.

Line checks are narrow projections; the only shuffle is the per-file
aggregate of invalid lines, which combines map-side and is tiny next to the
lines. Rejected files are removed from the load with an anti join against that
small table, broadcast while its checked size allows, so the lines themselves
are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.operators.lines import (
    REASONS,
    checked_lines,
    line_failure,
    non_empty,
    typed_columns,
    with_failure,
    with_fields,
)
from paysift.schemas import EMPLOYEE_SALARY
from paysift.sources import fs
from paysift.sources.lines import text_scan
from paysift.sources.parquet import parquet_write

# Above this many rejected files the anti join shuffles instead of broadcasting.
BROADCAST_REJECTED_FILES_LIMIT = 1_000_000

# The same results in DuckDB SQL, over the ``salary_lines`` view. ``judged`` gives, per
# non-empty line, its field count and the first failing field and reason.
SALARY_LINE_CHECKS_SQL = """
WITH split AS (
  SELECT source_file, line_no, value,
         CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
  FROM salary_lines WHERE length(value) > 0
), shaped AS (
  SELECT *, CAST(len(fields) AS INTEGER) AS n_fields FROM split
), judged AS (
  SELECT *,
    CASE WHEN n_fields <> 4 THEN 'field_count'
         WHEN fields[1] = '' THEN 'empty_field'
         WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') OR TRY_CAST(fields[1] AS INTEGER) IS NULL THEN 'not_a_number'
         WHEN fields[2] = '' THEN 'empty_field'
         WHEN NOT regexp_full_match(fields[2], '[+-]?[0-9]+') OR TRY_CAST(fields[2] AS INTEGER) IS NULL THEN 'not_a_number'
         WHEN fields[3] = '' THEN 'empty_field'
         WHEN NOT regexp_full_match(fields[3], '[+-]?[0-9]+') OR TRY_CAST(fields[3] AS INTEGER) IS NULL THEN 'not_a_number'
         WHEN fields[4] = '' THEN 'empty_field'
         WHEN NOT regexp_full_match(fields[4], '[+-]?[0-9]+') OR TRY_CAST(fields[4] AS BIGINT) IS NULL THEN 'not_a_number'
    END AS reason,
    CASE WHEN n_fields <> 4 THEN NULL
         WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') OR TRY_CAST(fields[1] AS INTEGER) IS NULL THEN 0
         WHEN NOT regexp_full_match(fields[2], '[+-]?[0-9]+') OR TRY_CAST(fields[2] AS INTEGER) IS NULL THEN 1
         WHEN NOT regexp_full_match(fields[3], '[+-]?[0-9]+') OR TRY_CAST(fields[3] AS INTEGER) IS NULL THEN 2
         WHEN NOT regexp_full_match(fields[4], '[+-]?[0-9]+') OR TRY_CAST(fields[4] AS BIGINT) IS NULL THEN 3
    END AS field
  FROM shaped
)
"""

INVALID_SALARY_LINES_SQL = (
    SALARY_LINE_CHECKS_SQL
    + "SELECT source_file, line_no, n_fields, reason, CAST(field AS INTEGER) AS field FROM judged WHERE reason IS NOT NULL"
)

REJECTED_SALARY_FILES_SQL = (
    SALARY_LINE_CHECKS_SQL
    + """, per_file AS (
  SELECT source_file, count(*) AS n_lines FROM salary_lines GROUP BY source_file
), bad AS (
  SELECT source_file, count(*) AS n_invalid, min(line_no) AS first_bad_line,
         arg_min(reason, line_no) AS reason
  FROM judged WHERE reason IS NOT NULL GROUP BY source_file
)
SELECT p.source_file, p.n_lines, b.n_invalid, b.first_bad_line, b.reason
FROM per_file p JOIN bad b USING (source_file)
"""
)

_TYPED_VALID_ROWS = """
SELECT CAST(fields[1] AS INTEGER) AS employee_id, CAST(fields[2] AS INTEGER) AS department_id,
       CAST(fields[3] AS INTEGER) AS salary, CAST(fields[4] AS BIGINT) AS timpestamp
FROM judged WHERE reason IS NULL
"""

LOADED_SALARY_ROWS_SQL = (
    SALARY_LINE_CHECKS_SQL
    + _TYPED_VALID_ROWS
    + " AND source_file NOT IN (SELECT source_file FROM judged WHERE reason IS NOT NULL)"
)

VALID_SALARY_ROWS_SQL = SALARY_LINE_CHECKS_SQL + _TYPED_VALID_ROWS

SALARY_LOAD_SUMMARY_SQL = (
    SALARY_LINE_CHECKS_SQL
    + """, per_file AS (
  SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE length(value) = 0) AS n_empty
  FROM salary_lines GROUP BY source_file
), judged_per_file AS (
  SELECT source_file,
         count(*) FILTER (WHERE reason IS NULL) AS n_valid,
         count(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
         count(*) FILTER (WHERE reason = 'empty_field') AS n_empty_field,
         count(*) FILTER (WHERE reason = 'not_a_number') AS n_not_a_number
  FROM judged GROUP BY source_file
), files AS (
  SELECT p.source_file, p.n_lines, p.n_empty, coalesce(j.n_valid, 0) AS n_valid,
         coalesce(j.n_field_count, 0) AS n_field_count, coalesce(j.n_empty_field, 0) AS n_empty_field,
         coalesce(j.n_not_a_number, 0) AS n_not_a_number
  FROM per_file p LEFT JOIN judged_per_file j USING (source_file)
)
SELECT count(*)::BIGINT AS n_files,
       coalesce(sum(n_lines), 0)::BIGINT AS n_lines,
       coalesce(sum(n_empty), 0)::BIGINT AS n_empty,
       coalesce(sum(n_valid), 0)::BIGINT AS n_valid,
       coalesce(sum(n_field_count), 0)::BIGINT AS n_field_count,
       coalesce(sum(n_empty_field), 0)::BIGINT AS n_empty_field,
       coalesce(sum(n_not_a_number), 0)::BIGINT AS n_not_a_number,
       count(*) FILTER (WHERE n_field_count + n_empty_field + n_not_a_number > 0)::BIGINT AS n_rejected_files,
       coalesce(sum(n_valid) FILTER (WHERE n_field_count + n_empty_field + n_not_a_number = 0), 0)::BIGINT
         AS n_loaded_rows
FROM files
"""
)

SALARY_LINE_FIELDS_SQL = """
SELECT source_file, line_no,
       CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
FROM salary_lines WHERE length(value) > 0
"""

SALARY_FIELD_COUNTS_SQL = """
WITH s AS (
  SELECT source_file, line_no,
         CAST(CASE WHEN regexp_replace(value, ',+$', '') = '' THEN 0
                   ELSE len(string_split(regexp_replace(value, ',+$', ''), ',')) END AS INTEGER) AS n_fields
  FROM salary_lines WHERE length(value) > 0
)
SELECT source_file, line_no, n_fields, n_fields = 4 AS ok FROM s
"""


def salary_line_checks(lines: DataFrame, schema: T.StructType = EMPLOYEE_SALARY) -> DataFrame:
    """Non-empty lines with ``fields``, ``n_fields`` and ``failure`` (NULL when valid)."""
    return checked_lines(lines, schema)


def validate_salary_lines(lines: DataFrame, schema: T.StructType = EMPLOYEE_SALARY) -> DataFrame:
    """Every line the loader would reject, with its field count, reason and field.

    ``reason`` is ``field_count`` when the count is wrong, else the first
    failing field from the left decides: ``empty_field`` or ``not_a_number``;
    ``field`` is that field's 0-based position. Nothing is loaded.
    """
    return (
        salary_line_checks(lines, schema)
        .where(F.col("failure").isNotNull())
        .select(
            "source_file",
            "line_no",
            "n_fields",
            F.col("failure.reason").alias("reason"),
            F.col("failure.field").alias("field"),
        )
    )


def _invalid_lines(lines: DataFrame, place: str, schema: T.StructType) -> tuple[DataFrame, list[Column]]:
    """Judged lines, and the aggregates ``n_lines``, ``n_invalid`` and ``first`` over them.

    ``first`` is the invalid line with the lowest ``place`` and its reason as one
    long, ``place`` * 4 + the reason's code, so the aggregate keeps fixed-width
    buffers and runs as a hash aggregate with map-side combine (a struct minimum
    would force a sort of every line by file).
    """
    judged = with_failure(
        with_fields(lines), F.when(F.length("value") > 0, line_failure(F.col("fields"), schema))
    )
    bad = F.col("failure").isNotNull()
    code = F.lit(0)
    for i, reason in enumerate(REASONS, 1):
        code = F.when(F.col("failure.reason") == F.lit(reason), F.lit(i)).otherwise(code)
    return judged, [
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(bad).alias("n_invalid"),
        F.min(F.when(bad, F.col(place) * F.lit(4) + code)).alias("first"),
    ]


def _rejection_report(files: DataFrame) -> DataFrame:
    """The rejected ones of ``files`` (``source_file, n_lines, n_invalid, first``), with ``first`` unpacked."""
    return files.where(F.col("n_invalid") > 0).select(
        "source_file",
        "n_lines",
        "n_invalid",
        F.shiftright("first", 2).alias("first_bad_line"),
        F.element_at(F.array(*map(F.lit, REASONS)), (F.col("first") % 4).cast("int")).alias("reason"),
    )


def rejected_files(lines: DataFrame, schema: T.StructType = EMPLOYEE_SALARY) -> DataFrame:
    """Per file holding an invalid line: line counts and its first invalid line.

    ``n_lines`` counts every line, empty ones included; ``n_invalid`` the
    invalid non-empty lines; ``first_bad_line`` and ``reason`` describe the
    lowest-numbered invalid line. One aggregation by file; a huge file
    collapses map-side to one partial row per input partition.
    """
    judged, sums = _invalid_lines(lines.select("source_file", "line_no", "value"), "line_no", schema)
    return _rejection_report(judged.groupBy("source_file").agg(*sums))


def rejected_text_files(scan: DataFrame, schema: T.StructType = EMPLOYEE_SALARY) -> DataFrame:
    """:func:`rejected_files` for a scan of text files (see :func:`paysift.sources.lines.text_scan`).

    Only the first invalid line needs its number, so the lines are read once:
    each input split gives its line count and its first invalid line, and the
    splits before it in the file give the rest of the number.
    """
    judged, sums = _invalid_lines(scan.select("source_file", "block_start", "rid", "value"), "rid", schema)
    splits = judged.groupBy("source_file", "block_start").agg(*sums, F.min("rid").alias("first_rid"))
    up_to = Window.partitionBy("source_file").orderBy("block_start")
    before = F.sum("n_lines").over(up_to) - F.col("n_lines")
    numbered = splits.withColumn("first", F.col("first") + 4 * (before + 1 - F.col("first_rid")))
    return _rejection_report(
        numbered.groupBy("source_file").agg(
            F.sum("n_lines").alias("n_lines"), F.sum("n_invalid").alias("n_invalid"), F.min("first").alias("first")
        )
    )


def load_summary(lines: DataFrame, schema: T.StructType = EMPLOYEE_SALARY) -> DataFrame:
    """One-row audit of a salary export load, exactly one row even for no input.

    Files and lines; empty and valid lines; invalid lines by reason; files the
    strict policy rejects and the rows it loads. A per-file aggregate then a
    global one, both with fixed-width buffers combined map-side.
    """
    judged = with_failure(
        with_fields(lines.select("source_file", "value")),
        F.when(F.length("value") > 0, line_failure(F.col("fields"), schema)),
    )
    reason = F.col("failure.reason")
    by_reason = [F.count_if(reason == F.lit(r)).alias(f"n_{r}") for r in REASONS]
    per_file = judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.length("value") == 0).alias("n_empty"),
        F.count_if((F.length("value") > 0) & F.col("failure").isNull()).alias("n_valid"),
        *by_reason,
    )
    invalid = sum((F.col(f"n_{r}") for r in REASONS), F.lit(0))
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
              for c in ["n_lines", "n_empty", "n_valid"] + [f"n_{r}" for r in REASONS]]
    return per_file.agg(
        F.count(F.lit(1)).alias("n_files"),
        *totals,
        F.count_if(invalid > 0).alias("n_rejected_files"),
        F.coalesce(F.sum(F.when(invalid == 0, F.col("n_valid"))), F.lit(0)).cast("bigint").alias("n_loaded_rows"),
    )


def parse_valid_lines(lines: DataFrame, schema: T.StructType = EMPLOYEE_SALARY) -> DataFrame:
    """The typed rows of every valid non-empty line, whatever else its file holds."""
    checked = salary_line_checks(lines, schema)
    return checked.where(F.col("failure").isNull()).select(*typed_columns(F.col("fields"), schema))


def without_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines whose ``source_file`` is not listed in ``files``.

    ``files`` is a small, already materialised table; it is broadcast while
    its row count is under :data:`BROADCAST_REJECTED_FILES_LIMIT`.
    """
    keys = files.select("source_file")
    if keys.count() <= BROADCAST_REJECTED_FILES_LIMIT:
        keys = F.broadcast(keys)
    return lines.join(keys, "source_file", "left_anti")


def accepted_rows(lines: DataFrame, rejected: DataFrame, schema: T.StructType = EMPLOYEE_SALARY) -> DataFrame:
    """Typed rows of every non-empty line of the files not listed in ``rejected``.

    Every line of an accepted file is valid, so the lines are only split and
    converted here; the checks already ran when ``rejected`` was computed.
    """
    kept = without_files(non_empty(lines.select("source_file", "value")), rejected)
    return with_fields(kept).select(*typed_columns(F.col("fields"), schema))


@dataclass
class LoadResult:
    """Where a load wrote its outputs, and those outputs read back."""

    rows: DataFrame
    rejected: DataFrame
    rows_path: str
    rejected_path: str


def _load_accepted(spark: SparkSession, lines: DataFrame, report: DataFrame, output: str, rejected_output: str,
                   schema: T.StructType) -> LoadResult:
    for p in (output, rejected_output):
        if fs.exists(spark, p):
            raise FileExistsError(f"output path already exists: {p}")
    report.write.mode("errorifexists").parquet(rejected_output)
    rejected = spark.read.parquet(rejected_output)
    parquet_write(accepted_rows(lines, rejected, schema), output, codec="snappy")
    return LoadResult(spark.read.parquet(output), rejected, output, rejected_output)


def csv_to_parquet(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    rejected_output: str,
    schema: T.StructType = EMPLOYEE_SALARY,
) -> LoadResult:
    """Strict load: write the rows of every fully valid file as Snappy Parquet.

    First the rejected-files report is computed and written to
    ``rejected_output`` (it is small: one row per bad file), then the lines of
    all other files are converted and written to ``output``. Existing output
    paths are refused before any work starts.
    """
    return _load_accepted(spark, lines, rejected_files(lines, schema), output, rejected_output, schema)


def csv_files_to_parquet(
    spark: SparkSession,
    source: str,
    output: str,
    rejected_output: str,
    schema: T.StructType = EMPLOYEE_SALARY,
) -> LoadResult:
    """Strict load straight from export files (a file or a folder of text files), without a copy of them."""
    scan = text_scan(spark, source)
    return _load_accepted(spark, scan, rejected_text_files(scan, schema), output, rejected_output, schema)


def csv_to_parquet_quarantine(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    quarantine_output: str,
    schema: T.StructType = EMPLOYEE_SALARY,
) -> LoadResult:
    """Lenient load: every valid line to ``output``, every invalid one to quarantine.

    The quarantine keeps ``source_file``, ``line_no``, ``value`` and ``reason``
    (field_count, empty_field or not_a_number). Valid rows plus quarantined
    lines plus empty lines equal the input lines. Both writes are narrow,
    shuffle-free stages.
    """
    for p in (output, quarantine_output):
        if fs.exists(spark, p):
            raise FileExistsError(f"output path already exists: {p}")
    checked = salary_line_checks(lines, schema)
    (
        checked.where(F.col("failure").isNotNull())
        .select("source_file", "line_no", "value", F.col("failure.reason").alias("reason"))
        .write.mode("errorifexists")
        .parquet(quarantine_output)
    )
    parquet_write(parse_valid_lines(lines, schema), output, codec="snappy")
    return LoadResult(
        spark.read.parquet(output), spark.read.parquet(quarantine_output), output, quarantine_output
    )
