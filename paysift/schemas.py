"""Record schemas of the payroll data and the declared-schema resolver.

Schemas are declared, never inferred. Text exports bind to them by position
and Parquet tables by column name.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions.csv_dialect import is_supported

# One salary event: who, in which department, how much, when (epoch seconds).
# The misspelt ``timpestamp`` is the name the exporting system uses; existing
# files load by name, so it is kept.
EMPLOYEE_SALARY = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType(), False),
        T.StructField("department_id", T.IntegerType(), False),
        T.StructField("salary", T.IntegerType(), False),
        T.StructField("timpestamp", T.LongType(), False),
    ]
)

# The per-employee intermediate table of the salary query.
MAX_SALARY_BY_EMPLOYEE = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType(), False),
        T.StructField("salary", T.IntegerType(), False),
    ]
)

# A staff profile snapshot; only the employee is required.
STAFF_PROFILE = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType(), False),
        T.StructField("active", T.BooleanType(), True),
        T.StructField("grade", T.IntegerType(), True),
        T.StructField("badge_no", T.LongType(), True),
        T.StructField("fte", T.FloatType(), True),
        T.StructField("hourly_rate", T.DoubleType(), True),
        T.StructField("title", T.StringType(), True),
    ]
)

# The columns the salary query reads and the type each must have.
SALARY_QUERY_COLUMNS = {
    "employee_id": T.IntegerType(),
    "department_id": T.IntegerType(),
    "salary": T.IntegerType(),
}

# Declared record-schema types and the Spark type each loads as. Types that
# are absent here (such as fixed) cannot be loaded from text.
DECLARED_TO_SPARK = {
    "int": "int",
    "long": "bigint",
    "boolean": "boolean",
    "float": "float",
    "double": "double",
    "string": "string",
    "enum": "string",
    "bytes": "binary",
}

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "binary": T.BinaryType(),
}


class SchemaError(ValueError):
    """A table or a declared schema does not have the columns a job needs."""


def spark_type_of(declared: F.Column) -> F.Column:
    """Spark type name for a declared type column, NULL when not loadable."""
    expr = F.lit(None).cast("string")
    for name, spark_type in reversed(list(DECLARED_TO_SPARK.items())):
        expr = F.when(declared == F.lit(name), F.lit(spark_type)).otherwise(expr)
    return expr


def require_columns(schema: T.StructType, required: dict[str, T.DataType], what: str = "input") -> None:
    """Raise :class:`SchemaError` unless every required column exists with its type.

    Parquet columns bind by name, so a missing column must fail here instead of
    being read as NULLs.
    """
    stored = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, dtype in required.items():
        if name not in stored:
            problems.append(f"{name} is missing")
        elif stored[name] != dtype:
            problems.append(
                f"{name} is {stored[name].simpleString()}, expected {dtype.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{what} does not match the declared schema: " + "; ".join(problems))


def declared_schema(schema_columns: DataFrame, schema_name: str) -> T.StructType:
    """Build the ``StructType`` of one declared schema from a schema-columns table.

    The table has one row per field (schema_name, field_no, column_name,
    avro_type, nullable). Only the rows of one schema are brought to the Spark driver,
    and their number is the schema's width. A schema holding a type the loader
    cannot convert is rejected here, before any line is read.
    """
    rows = (
        schema_columns.where(F.col("schema_name") == F.lit(schema_name))
        .select("field_no", "column_name", "avro_type", "nullable")
        .orderBy("field_no")
        .collect()
    )
    if not rows:
        raise SchemaError(f"no declared schema named {schema_name!r}")
    positions = [r["field_no"] for r in rows]
    if positions != list(range(len(rows))):
        raise SchemaError(f"schema {schema_name!r} has field positions {positions}, expected 0..{len(rows) - 1}")
    fields = []
    for r in rows:
        spark_type = DECLARED_TO_SPARK.get(r["avro_type"])
        if spark_type is None:
            raise SchemaError(
                f"schema {schema_name!r} declares {r['column_name']} as {r['avro_type']}, "
                "a type the loader cannot convert"
            )
        dtype = _SPARK_TYPES[spark_type]
        assert is_supported(dtype)
        fields.append(T.StructField(r["column_name"], dtype, bool(r["nullable"])))
    return T.StructType(fields)


def schema_from_avro(document: str) -> T.StructType:
    """Build a ``StructType`` from an Avro record schema in JSON.

    Each field's type is a primitive name or a union of them; a union holding
    ``"null"`` makes the column nullable. Types map as in
    :data:`DECLARED_TO_SPARK`; anything else (fixed, records, arrays, maps or
    unions of two non-null types) is rejected, since the loader cannot fill
    it from text.
    """
    record = json.loads(document)
    if not isinstance(record, dict) or record.get("type") != "record":
        raise SchemaError("an Avro schema for a table must be a record")
    fields = []
    for field in record.get("fields", []):
        declared = field["type"]
        branches = declared if isinstance(declared, list) else [declared]
        names = [b if isinstance(b, str) else b.get("type") for b in branches]
        non_null = [n for n in names if n != "null"]
        if len(non_null) != 1 or non_null[0] not in DECLARED_TO_SPARK:
            raise SchemaError(f"field {field['name']} has type {declared!r}, which the loader cannot convert")
        dtype = _SPARK_TYPES[DECLARED_TO_SPARK[non_null[0]]]
        fields.append(T.StructField(field["name"], dtype, "null" in names))
    return T.StructType(fields)
