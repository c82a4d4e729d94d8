"""Parquet source and sink for typed payroll tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paysift.operators.groups import require_not_null
from paysift.schemas import SALARY_QUERY_COLUMNS, require_columns

# The same result in DuckDB SQL: the stored EmployeeSalary rows, every repeat kept.
EMPLOYEE_SALARY_ROWS_SQL = "SELECT employee_id, department_id, salary, timpestamp FROM salary_records"


def parquet_scan(
    spark: SparkSession, path: str, required: dict[str, T.DataType] = SALARY_QUERY_COLUMNS
) -> DataFrame:
    """Read a Parquet table with its own embedded schema, checking it first.

    Columns bind by name. Before any row is read, the stored schema must hold
    every ``required`` column with exactly its type. That schema comes from one
    file; a file that lacks a required column would be read as NULLs, so a NULL
    in a required column fails the read.
    Other columns pass through as stored.
    """
    df = spark.read.parquet(path)
    require_columns(df.schema, required, what=f"Parquet table {path}")
    return require_not_null(df, *required)


def parquet_write(df: DataFrame, path: str, codec: str = "snappy", dictionary: bool = True) -> None:
    """Write rows as Parquet with the given codec and dictionary encoding.

    An existing ``path`` is refused (Spark's ``errorifexists`` save mode). The
    settings change the files, never the rows.
    """
    (
        df.write.mode("errorifexists")
        .option("compression", codec)
        .option("parquet.enable.dictionary", "true" if dictionary else "false")
        .parquet(path)
    )
