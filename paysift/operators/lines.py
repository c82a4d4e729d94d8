"""Line-level checks and conversions of the text loader.

Input is a table of export lines: ``source_file``, ``line_no`` and ``value``
(the line's text without its terminator). Every operator here is a narrow,
shuffle-free projection or filter over that table, so a load parallelises over
input splits exactly like the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions.csv_dialect import field_count, is_numeric, parse_field, split_fields

# Why a line does not load, in the order the checks apply.
FIELD_COUNT = "field_count"
EMPTY_FIELD = "empty_field"
NOT_A_NUMBER = "not_a_number"
REASONS = (FIELD_COUNT, EMPTY_FIELD, NOT_A_NUMBER)

_FAILURE = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("field", T.IntegerType()),
        T.StructField("column", T.StringType()),
    ]
)


def non_empty(lines: DataFrame) -> DataFrame:
    """Lines whose text is not zero-length; a line of one space is kept."""
    return lines.where(F.length("value") > 0)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, the line split by the export dialect, and ``n_fields``."""
    return lines.withColumn("fields", split_fields("value")).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def check_field_count(lines: DataFrame, n: int) -> DataFrame:
    """Per non-empty line, its field count and whether it equals ``n``."""
    return non_empty(lines).select(
        "source_file",
        "line_no",
        field_count("value").alias("n_fields"),
        (field_count("value") == F.lit(n)).alias("ok"),
    )


def require_field_count(lines: DataFrame, n: int) -> DataFrame:
    """Fail the job on the first non-empty line whose field count is not ``n``.

    The error reports both counts and the line.
    """
    count = field_count("value")
    message = F.format_string(
        "%s, line %d: the schema has %d fields, but the line has %d: %s",
        F.col("source_file"), F.col("line_no"), F.lit(n), count, F.col("value"),
    )
    return non_empty(lines).where(F.when(count != F.lit(n), F.raise_error(message)).otherwise(F.lit(True)))


def line_failure(fields: Column, schema: T.StructType) -> Column:
    """Why a split line does not load under ``schema``, or NULL when it loads.

    A struct of ``reason`` (field_count, empty_field or not_a_number), the
    0-based ``field`` and its ``column`` name. Checks run as one ordered CASE:
    the field count first, then field by field from the left, emptiness of a
    required field before its conversion.
    """
    def failure(reason: str, i: int | None, name: str | None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.lit(i).cast("int").alias("field"),
            F.lit(name).cast("string").alias("column"),
        )

    case = F.when(F.size(fields) != F.lit(len(schema.fields)), failure(FIELD_COUNT, None, None))
    for i, f in enumerate(schema.fields):
        text = F.get(fields, i)
        if not f.nullable:
            case = case.when(text == F.lit(""), failure(EMPTY_FIELD, i, f.name))
        if is_numeric(f.dataType):
            case = case.when(
                (text != F.lit("")) & parse_field(text, f.dataType).isNull(),
                failure(NOT_A_NUMBER, i, f.name),
            )
    return case.otherwise(F.lit(None).cast(_FAILURE))


def with_failure(lines: DataFrame, failure: Column) -> DataFrame:
    """Add the ``failure`` column, evaluated exactly once per line.

    The column comes out of a one-row generator (``inline`` of a one-element
    array). Were it a plain projection, the optimizer would inline it into any
    filter on it above, re-running the split of the line once per field
    check; a generator's output is not inlined, so the split happens once and
    the checks stay in generated code.
    """
    return lines.select("*", F.inline(F.array(F.struct(failure.alias("failure")))))


def checked_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Non-empty lines with ``fields``, ``n_fields`` and ``failure`` under ``schema``."""
    return with_failure(with_fields(non_empty(lines)), line_failure(F.col("fields"), schema))


def typed_values(fields: Column, schema: T.StructType) -> list[Column]:
    """The fields converted by position into the schema's types (unnamed)."""
    return [parse_field(F.get(fields, i), f.dataType) for i, f in enumerate(schema.fields)]


def typed_columns(fields: Column, schema: T.StructType) -> list[Column]:
    """The fields converted by position into the schema's named, typed columns."""
    return [v.alias(f.name) for v, f in zip(typed_values(fields, schema), schema.fields)]


def empty_to_null(lines: DataFrame, n: int) -> DataFrame:
    """Lines with exactly ``n`` fields, each zero-length field replaced by NULL.

    Applies to every column type, strings included; a field of one space is
    kept as it is.
    """
    return (
        with_fields(non_empty(lines))
        .where(F.col("n_fields") == F.lit(n))
        .select(
            "source_file",
            "line_no",
            F.transform("fields", lambda x: F.nullif(x, F.lit(""))).alias("fields"),
        )
    )


def cast_to_schema(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert lines with the schema's field count into typed columns.

    ``error`` names the first column, from the left, that does not convert
    (an empty required field included); all typed columns are then NULL so a
    half-converted row can never be mistaken for a good one.
    """
    checked = checked_lines(lines, schema).where(F.col("n_fields") == F.lit(len(schema.fields)))
    ok = F.col("failure").isNull()
    return checked.select(
        "source_file",
        "line_no",
        *[F.when(ok, v).alias(f.name) for v, f in zip(typed_values(F.col("fields"), schema), schema.fields)],
        F.col("failure.column").alias("error"),
    )


def require_conversion(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed rows of every non-empty line, failing the job on the first line that does not load.

    The error names the file, the line number, the reason and the column.
    Use :func:`cast_to_schema` to mark such lines instead.
    """
    checked = checked_lines(lines, schema)
    message = F.format_string(
        "line %d of %s does not load: %s in %s (%s)",
        F.col("line_no"), F.col("source_file"), F.col("failure.reason"),
        F.coalesce(F.col("failure.column"), F.lit("field count")), F.col("value"),
    )
    guarded = checked.where(F.when(F.col("failure").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
    return guarded.select(*typed_columns(F.col("fields"), schema))
