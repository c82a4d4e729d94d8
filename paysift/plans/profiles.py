"""Staff profiles: loading profile exports and per-grade queries.

Profile exports bind seven fields by position to the declared staff_profile
schema (employee_id int required; active boolean, grade int, badge_no bigint,
fte float, hourly_rate double, title string, all nullable). Empty fields are
NULL; conversions follow :mod:`paysift.functions.csv_dialect`. A line that does
not convert goes to a quarantine instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.operators.groups import max_by_key, single_valued_groups
from paysift.operators.lines import FIELD_COUNT, checked_lines, line_failure, typed_columns, with_failure, with_fields
from paysift.schemas import STAFF_PROFILE
from paysift.sources import fs
from paysift.sources.parquet import parquet_write

# The same result in DuckDB SQL, over ``profile_lines``: the staff_profile rules written
# out field by field (integer and floating grammars, Java-style trimming and
# hexadecimal floating literals), as an independent statement of the loader.
_INTEGER_RE = "[+-]?[0-9]+"
_FLOAT_RE = (
    r"[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)[\x00-\x20]*"
)


def _int_ok(f: str, sql_type: str) -> str:
    return f"(regexp_full_match({f}, '{_INTEGER_RE}') AND TRY_CAST({f} AS {sql_type}) IS NOT NULL)"


def _float_value(f: str, sql_type: str) -> str:
    bare = rf"regexp_replace(regexp_replace({f}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '')"
    hexadecimal = (
        f"((coalesce(TRY_CAST('0x' || regexp_extract({bare}, '0[xX]([0-9a-fA-F]*)', 1) AS HUGEINT), 0)"
        f" + coalesce(TRY_CAST('0x' || regexp_extract({bare}, '\\.([0-9a-fA-F]*)', 1) AS HUGEINT), 0)"
        f" / pow(16, length(regexp_extract({bare}, '\\.([0-9a-fA-F]*)', 1))))"
        f" * pow(2, CAST(regexp_extract({bare}, '[pP]([+-]?[0-9]+)', 1) AS INTEGER))"
        f" * CASE WHEN starts_with({bare}, '-') THEN -1 ELSE 1 END)"
    )
    return (
        f"CASE WHEN {f} = '' OR NOT regexp_full_match({f}, '{_FLOAT_RE}') THEN NULL "
        f"WHEN regexp_matches({bare}, '0[xX]') THEN CAST({hexadecimal} AS {sql_type}) "
        f"ELSE TRY_CAST({bare} AS {sql_type}) END"
    )


PROFILE_CHECKS_SQL = f"""
WITH split AS (
  SELECT source_file, line_no, value,
         CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
  FROM profile_lines WHERE length(value) > 0
), judged AS (
  SELECT *, CAST(len(fields) AS INTEGER) AS n_fields,
    CASE WHEN len(fields) <> 7 THEN 'field_count'
         WHEN fields[1] = '' OR NOT {_int_ok('fields[1]', 'INTEGER')} THEN 'employee_id'
         WHEN fields[3] <> '' AND NOT {_int_ok('fields[3]', 'INTEGER')} THEN 'grade'
         WHEN fields[4] <> '' AND NOT {_int_ok('fields[4]', 'BIGINT')} THEN 'badge_no'
         WHEN fields[5] <> '' AND NOT regexp_full_match(fields[5], '{_FLOAT_RE}') THEN 'fte'
         WHEN fields[6] <> '' AND NOT regexp_full_match(fields[6], '{_FLOAT_RE}') THEN 'hourly_rate'
    END AS failure
  FROM split
), typed AS (
  SELECT source_file, line_no, value, n_fields, failure,
         CAST(nullif(fields[1], '') AS INTEGER) AS employee_id,
         CASE WHEN fields[2] <> '' THEN lower(fields[2]) = 'true' END AS active,
         CAST(nullif(fields[3], '') AS INTEGER) AS grade,
         CAST(nullif(fields[4], '') AS BIGINT) AS badge_no,
         {_float_value('fields[5]', 'FLOAT')} AS fte,
         {_float_value('fields[6]', 'DOUBLE')} AS hourly_rate,
         nullif(fields[7], '') AS title
  FROM judged WHERE failure IS NULL
)
"""

INVALID_PROFILE_LINES_SQL = (
    PROFILE_CHECKS_SQL
    + "SELECT source_file, line_no, n_fields, CASE WHEN failure <> 'field_count' THEN failure END AS column "
    + "FROM judged WHERE failure IS NOT NULL"
)

LOADED_PROFILES_SQL = (
    PROFILE_CHECKS_SQL
    + "SELECT employee_id, active, grade, badge_no, fte, hourly_rate, title FROM typed"
)

PROFILES_CAST_TO_SCHEMA_SQL = (
    PROFILE_CHECKS_SQL
    + """SELECT j.source_file, j.line_no, t.employee_id, t.active, t.grade, t.badge_no, t.fte, t.hourly_rate,
       t.title, j.failure AS error
FROM judged j LEFT JOIN typed t USING (source_file, line_no)
WHERE j.n_fields = 7"""
)

PROFILE_FIELDS_EMPTY_AS_NULL_SQL = """
WITH split AS (
  SELECT source_file, line_no,
         CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
  FROM profile_lines WHERE length(value) > 0
)
SELECT source_file, line_no, list_transform(fields, lambda x: nullif(x, '')) AS fields
FROM split WHERE len(fields) = 7
"""

PROFILE_LOAD_SUMMARY_SQL = (
    PROFILE_CHECKS_SQL
    + """, per_line AS (
  SELECT l.source_file, l.line_no, length(l.value) = 0 AS empty, j.failure
  FROM profile_lines l LEFT JOIN judged j USING (source_file, line_no)
)
SELECT count(DISTINCT source_file)::BIGINT AS n_files,
       count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE empty)::BIGINT AS n_empty,
       count(*) FILTER (WHERE NOT empty AND failure IS NULL)::BIGINT AS n_loaded,
       count(*) FILTER (WHERE failure = 'field_count')::BIGINT AS n_field_count,
       count(*) FILTER (WHERE failure IS NOT NULL AND failure <> 'field_count')::BIGINT AS n_unconvertible
FROM per_line
"""
)

# The same result in DuckDB SQL, over ``staff_profiles``.
MAX_RATE_BY_GRADE_SQL = """
SELECT grade, greatest(coalesce(max(hourly_rate) FILTER (WHERE NOT isnan(hourly_rate)), 0), 0)::DOUBLE AS max_rate
FROM staff_profiles WHERE grade IS NOT NULL GROUP BY grade
"""

SINGLE_GRADE_EMPLOYEES_SQL = """
SELECT employee_id, min(grade) AS grade
FROM staff_profiles WHERE grade IS NOT NULL
GROUP BY employee_id HAVING min(grade) = max(grade)
"""


def profile_line_checks(lines: DataFrame, schema: T.StructType = STAFF_PROFILE) -> DataFrame:
    """Non-empty profile lines with ``fields``, ``n_fields`` and ``failure``."""
    return checked_lines(lines, schema)


def validate_profile_lines(lines: DataFrame, schema: T.StructType = STAFF_PROFILE) -> DataFrame:
    """Every non-empty line that does not load, naming the first failing column.

    ``column`` is NULL when the field count is wrong.
    """
    return (
        profile_line_checks(lines, schema)
        .where(F.col("failure").isNotNull())
        .select("source_file", "line_no", "n_fields", F.col("failure.column").alias("column"))
    )


def loadable_profiles(lines: DataFrame, schema: T.StructType = STAFF_PROFILE) -> DataFrame:
    """Typed rows of every line that loads; repeated lines are kept."""
    return (
        profile_line_checks(lines, schema)
        .where(F.col("failure").isNull())
        .select(*typed_columns(F.col("fields"), schema))
    )


def load_staff_profiles(
    spark: SparkSession,
    lines: DataFrame,
    schema: T.StructType,
    output: str,
    quarantine_output: str,
) -> tuple[DataFrame, DataFrame]:
    """Load profile lines as Snappy Parquet, quarantining lines that do not load.

    ``schema`` is the declared schema (see :func:`paysift.schemas.declared_schema`,
    which rejects unsupported types before any line is read). The quarantine
    holds ``source_file``, ``line_no``, ``value``, ``n_fields`` and the failing
    ``column``. Both outputs are narrow, shuffle-free writes; existing paths
    are refused. Returns both tables read back.
    """
    for p in (output, quarantine_output):
        if fs.exists(spark, p):
            raise FileExistsError(f"output path already exists: {p}")
    checked = profile_line_checks(lines, schema)
    (
        checked.where(F.col("failure").isNotNull())
        .select("source_file", "line_no", "value", "n_fields", F.col("failure.column").alias("column"))
        .write.mode("errorifexists")
        .parquet(quarantine_output)
    )
    parquet_write(loadable_profiles(lines, schema), output, codec="snappy")
    return spark.read.parquet(output), spark.read.parquet(quarantine_output)


def profile_load_summary(lines: DataFrame, schema: T.StructType = STAFF_PROFILE) -> DataFrame:
    """One-row audit of a staff-profile export load, exactly one row even for no input.

    Files, lines, empty lines, loaded lines, lines with the wrong field count
    and lines with a field that does not convert. A per-file aggregate, then a
    global one.
    """
    judged = with_failure(
        with_fields(lines.select("source_file", "value")),
        F.when(F.length("value") > 0, line_failure(F.col("fields"), schema)),
    )
    reason = F.col("failure.reason")
    per_file = judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.length("value") == 0).alias("n_empty"),
        F.count_if((F.length("value") > 0) & F.col("failure").isNull()).alias("n_loaded"),
        F.count_if(reason == F.lit(FIELD_COUNT)).alias("n_field_count"),
        F.count_if(reason != F.lit(FIELD_COUNT)).alias("n_unconvertible"),
    )
    return per_file.agg(
        F.count(F.lit(1)).alias("n_files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["n_lines", "n_empty", "n_loaded", "n_field_count", "n_unconvertible"]],
    )


def max_rate_by_grade(profiles: DataFrame) -> DataFrame:
    """Highest hourly rate per pay grade, starting from zero.

    Rows without a grade are ignored; NULL and NaN rates never count, so a
    grade whose rates are all NULL, NaN or negative gets 0.
    """
    graded = profiles.where(F.col("grade").isNotNull()).select("grade", "hourly_rate")
    return max_by_key(graded, "grade", "hourly_rate", floor=0.0, alias="max_rate")


def single_grade_employees(profiles: DataFrame) -> DataFrame:
    """Employees whose snapshots with a grade all show the same grade."""
    graded = profiles.where(F.col("grade").isNotNull()).select("employee_id", "grade")
    return single_valued_groups(graded, "employee_id", "grade")
