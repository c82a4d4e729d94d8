"""Declared-schema resolution and stored-schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.schemas import SchemaError, spark_type_of

# The same result in DuckDB SQL, over ``schema_columns``.
RESOLVED_DECLARED_SCHEMAS_SQL = """
WITH typed AS (
  SELECT schema_name, field_no, column_name,
         CASE avro_type WHEN 'int' THEN 'int' WHEN 'long' THEN 'bigint' WHEN 'boolean' THEN 'boolean'
                        WHEN 'float' THEN 'float' WHEN 'double' THEN 'double' WHEN 'string' THEN 'string'
                        WHEN 'enum' THEN 'string' WHEN 'bytes' THEN 'binary' END AS spark_type,
         nullable
  FROM schema_columns
)
SELECT schema_name, field_no, column_name, spark_type, nullable,
       bool_and(spark_type IS NOT NULL) OVER (PARTITION BY schema_name) AS usable
FROM typed
"""

STORED_VS_DECLARED_SALARY_SCHEMA_SQL = """
WITH declared AS (
  SELECT column_name,
         CASE avro_type WHEN 'int' THEN 'int' WHEN 'long' THEN 'bigint' WHEN 'boolean' THEN 'boolean'
                        WHEN 'float' THEN 'float' WHEN 'double' THEN 'double' WHEN 'string' THEN 'string'
                        WHEN 'enum' THEN 'string' WHEN 'bytes' THEN 'binary' END AS declared_type
  FROM schema_columns WHERE schema_name = 'employee_salary'
), stored AS (
  SELECT column_name,
         CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'BOOLEAN' THEN 'boolean'
                          WHEN 'FLOAT' THEN 'float' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                          WHEN 'BLOB' THEN 'binary' ELSE lower(column_type) END AS found_type
  FROM (DESCRIBE salary_records)
)
SELECT d.column_name, d.declared_type, s.found_type, coalesce(s.found_type = d.declared_type, false) AS ok
FROM declared d LEFT JOIN stored s USING (column_name)
"""


def resolve_declared_schema(schema_columns: DataFrame) -> DataFrame:
    """One row per declared field with its Spark type and whether its schema loads.

    ``spark_type`` is NULL for a declared type the loader cannot convert, and
    one such field makes its whole schema unusable. ``field_no`` is the text
    binding order. The window is per schema, whose size is its field count.
    """
    per_schema = Window.partitionBy("schema_name")
    typed = schema_columns.select(
        "schema_name", "field_no", "column_name", spark_type_of(F.col("avro_type")).alias("spark_type"), "nullable"
    )
    return typed.withColumn("usable", F.min(F.col("spark_type").isNotNull()).over(per_schema))


def check_input_schema(spark: SparkSession, stored: DataFrame, schema_columns: DataFrame, schema_name: str = "employee_salary") -> DataFrame:
    """Compare a stored table's schema with a declared schema, field by field.

    Output: ``column_name``, ``declared_type``, ``found_type`` (NULL when no
    stored column has exactly that name) and ``ok``. Only the stored table's
    schema is used (column names and types, never rows); stored columns that
    are not declared are ignored.
    """
    found = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in stored.schema.fields],
        "column_name string, found_type string",
    )
    declared = resolve_declared_schema(schema_columns).where(F.col("schema_name") == F.lit(schema_name))
    return (
        declared.join(F.broadcast(found), "column_name", "left")
        .select(
            "column_name",
            F.col("spark_type").alias("declared_type"),
            "found_type",
            F.coalesce(F.col("found_type") == F.col("spark_type"), F.lit(False)).alias("ok"),
        )
    )


def require_input_schema(spark: SparkSession, stored: DataFrame, schema_columns: DataFrame,
                         columns=("employee_id", "department_id", "salary"),
                         schema_name: str = "employee_salary") -> None:
    """Stop with an error when any of ``columns`` does not match its declaration."""
    bad = (
        check_input_schema(spark, stored, schema_columns, schema_name)
        .where(F.col("column_name").isin(list(columns)) & ~F.col("ok"))
        .collect()
    )
    if bad:
        raise SchemaError(
            "stored schema does not match the declaration: "
            + "; ".join(f"{r['column_name']} declared {r['declared_type']}, found {r['found_type']}" for r in bad)
        )
