"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

PAYROLL_TABLES = ["salary_records", "salary_lines", "profile_lines", "staff_profiles", "schema_columns"]


def records(spark, rows, partitions: int | None = None):
    """A salary-records DataFrame from (employee, department, salary[, ts]) tuples."""
    full = [tuple(r) + (1489939365,) * (4 - len(r)) for r in rows]
    schema = "employee_id int, department_id int, salary int, timpestamp bigint"
    df = spark.createDataFrame(full, schema)
    return df.repartition(partitions) if partitions else df


def lines_df(spark, values, source_file="exports/test.csv"):
    """A lines table with 1-based line numbers for one file."""
    return spark.createDataFrame(
        [(source_file, i + 1, v) for i, v in enumerate(values)],
        "source_file string, line_no bigint, value string",
    )


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in PAYROLL_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
