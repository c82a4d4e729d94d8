"""The salary query: the highest salary among single-department employees.

An employee counts only when every one of its salary rows carries the same
department; one seen in two departments is dropped entirely, whatever the row
order. Each kept employee contributes the larger of 0 and its highest salary.
The flagship answer is the largest such value, labelled ``MaxSalary``.

Plan shape (one lazy plan, two exchanges): Parquet scan of three columns ->
partial min/max(department_id), max(salary) per employee -> hash exchange on
employee_id -> final aggregate and ``min = max`` filter -> partial max ->
single-row exchange -> final max. A hot employee collapses to one partial row
per input partition before the shuffle.

Each ``*_SQL`` constant is the same query in DuckDB SQL over a view named after
the table; the tests compare the Spark plan with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.groups import floored, global_max, project_columns, require_not_null, single_valued_groups
from paysift.schemas import SALARY_QUERY_COLUMNS, require_columns

LABEL = "MaxSalary"

_BY_EMPLOYEE_CTE = """
WITH by_employee AS (
  SELECT CASE WHEN max(salary) > 0 THEN employee_id ELSE 0 END AS employee_id,
         greatest(max(salary), 0) AS salary
  FROM salary_records
  GROUP BY employee_id
  HAVING min(department_id) = max(department_id)
)
"""

MAX_SALARY_BY_EMPLOYEE_SQL = _BY_EMPLOYEE_CTE + "SELECT employee_id, salary FROM by_employee"

MAX_SALARY_SQL = (
    _BY_EMPLOYEE_CTE
    + "SELECT 'MaxSalary' AS label, max(salary) AS max_salary FROM by_employee HAVING count(*) > 0"
)

PER_EMPLOYEE_TEXT_LINES_SQL = _BY_EMPLOYEE_CTE + "SELECT concat(employee_id, chr(9), salary) AS value FROM by_employee"

SINGLE_DEPARTMENT_SQL = """
SELECT employee_id, min(department_id) AS department_id
FROM salary_records GROUP BY employee_id
HAVING min(department_id) = max(department_id)
"""

MAX_SALARY_PER_EMPLOYEE_SQL = """
SELECT employee_id, greatest(max(salary), 0) AS salary FROM salary_records GROUP BY employee_id
"""

OVERALL_MAX_SALARY_SQL = """
SELECT 'MaxSalary' AS label, greatest(max(salary), 0) AS max_salary
FROM salary_records HAVING count(*) > 0
"""

SALARY_COLUMNS_SQL = "SELECT employee_id, department_id, salary FROM salary_records"

MAX_SALARY_BY_DEPARTMENT_SQL = """
WITH kept AS (
  SELECT min(department_id) AS department_id, greatest(max(salary), 0) AS salary
  FROM salary_records GROUP BY employee_id
  HAVING min(department_id) = max(department_id)
)
SELECT department_id, max(salary) AS max_salary, count(*) AS n_employees
FROM kept GROUP BY department_id
"""

MULTI_DEPARTMENT_EMPLOYEES_SQL = """
SELECT employee_id, count(DISTINCT department_id) AS n_departments, count(*) AS n_rows
FROM salary_records GROUP BY employee_id
HAVING count(DISTINCT department_id) >= 2
"""

MAX_SALARY_BY_YEAR_SQL = """
WITH dated AS (
  SELECT CAST(year(DATE '1970-01-01' + CAST(timpestamp // 86400 AS INTEGER)) AS INTEGER) AS year,
         employee_id, department_id, salary
  FROM salary_records
  WHERE timpestamp >= 0 AND timpestamp < 253402300800
), kept AS (
  SELECT year, greatest(max(salary), 0) AS salary
  FROM dated GROUP BY year, employee_id
  HAVING min(department_id) = max(department_id)
)
SELECT year, max(salary) AS max_salary FROM kept GROUP BY year
"""

MAX_SALARY_SUMMARY_SQL = """
WITH per_employee AS (
  SELECT employee_id, count(*) AS n, min(department_id) = max(department_id) AS single,
         max(salary) AS top
  FROM salary_records GROUP BY employee_id
)
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows,
       count(*)::BIGINT AS n_employees,
       count(*) FILTER (WHERE single)::BIGINT AS n_single_department,
       CASE WHEN count(*) FILTER (WHERE single) > 0
            THEN greatest(max(top) FILTER (WHERE single), 0) END AS max_salary,
       CASE WHEN count(*) > 0 THEN greatest(max(top), 0) END AS max_salary_unfiltered
FROM per_employee
"""


def salary_columns(es: DataFrame) -> DataFrame:
    """The query's three columns, checked by name and type and guarded against NULLs."""
    require_columns(es.schema, SALARY_QUERY_COLUMNS)
    return project_columns(es, "employee_id", "department_id", "salary")


def _per_employee(es: DataFrame) -> DataFrame:
    """Single-department employees with their department and raw highest salary."""
    return single_valued_groups(salary_columns(es), "employee_id", "department_id", F.max("salary").alias("top"))


def max_salary_by_employee(es: DataFrame) -> DataFrame:
    """The per-employee table: one ``(employee_id, salary)`` row per kept employee.

    ``salary`` is the larger of 0 and the employee's highest salary; an
    employee whose highest salary is not above 0 is written as ``(0, 0)``, so
    such rows repeat. The value comes from an accumulator that starts at zero
    and only a strictly larger salary replaces it, together with its employee.
    """
    per = _per_employee(es)
    top = F.col("top")
    return per.select(
        F.when(top > 0, F.col("employee_id")).otherwise(F.lit(0)).cast("int").alias("employee_id"),
        F.greatest(top, F.lit(0)).cast("int").alias("salary"),
    )


def max_salary(es: DataFrame) -> DataFrame:
    """Flagship: ``(label='MaxSalary', max_salary)``, or no row when no employee is kept."""
    return global_max(max_salary_by_employee(es), "salary", label=LABEL, floor=0, alias="max_salary")


def max_salary_by_department(es: DataFrame) -> DataFrame:
    """Per department: the highest kept value and how many kept employees it has."""
    per = _per_employee(es)
    return per.groupBy("department_id").agg(
        F.max(F.greatest(F.col("top"), F.lit(0))).cast("int").alias("max_salary"),
        F.count(F.lit(1)).alias("n_employees"),
    )


def multi_department_employees(es: DataFrame) -> DataFrame:
    """The employees the salary query drops, with their department and row counts.

    Two small aggregations: rows per (employee, department), then departments
    and rows per employee. Both combine map-side, so a hot employee or
    department never reaches one task as raw rows.
    """
    rows = require_not_null(es.select("employee_id", "department_id"), "employee_id", "department_id")
    per_department = rows.groupBy("employee_id", "department_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_department.groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("n_departments"), F.sum("n").alias("n_rows"))
        .where(F.col("n_departments") >= 2)
    )


# Epoch seconds at 10000-01-01T00:00:00Z; later values (and negative ones) fall
# outside calendar years 1970 to 9999 and are ignored by the yearly query.
END_OF_YEAR_9999 = 253402300800


def max_salary_by_year(es: DataFrame) -> DataFrame:
    """The flagship computed separately for each UTC calendar year of the events.

    An employee is kept in a year when all its rows of that year share one
    department. The year is computed from whole days since the epoch, so it
    does not depend on the session time zone.
    """
    require_columns(es.schema, SALARY_QUERY_COLUMNS)
    ts = F.col("timpestamp")
    dated = es.where((ts >= 0) & (ts < F.lit(END_OF_YEAR_9999))).select(
        F.year(F.date_from_unix_date(F.floor(ts / F.lit(86400)).cast("int"))).alias("year"),
        "employee_id",
        "department_id",
        "salary",
    )
    dated = require_not_null(dated, "employee_id", "department_id", "salary")
    kept = (
        dated.groupBy("year", "employee_id")
        .agg(
            F.min("department_id").alias("lo"),
            F.max("department_id").alias("hi"),
            F.max("salary").alias("top"),
        )
        .where(F.col("lo") == F.col("hi"))
    )
    return kept.groupBy("year").agg(F.max(F.greatest(F.col("top"), F.lit(0))).cast("int").alias("max_salary"))


def max_salary_summary(es: DataFrame) -> DataFrame:
    """One-row audit: rows, employees, single-department employees and both maxima.

    Always exactly one row, also for an empty table. ``max_salary`` is NULL
    when no employee is kept, ``max_salary_unfiltered`` when the table is empty.
    """
    per = (
        salary_columns(es)
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.min("department_id") == F.max("department_id")).alias("single"),
            F.max("salary").alias("top"),
        )
    )
    return per.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_employees"),
        F.count_if(F.col("single")).alias("n_single_department"),
        floored(F.max(F.when(F.col("single"), F.col("top"))), 0).cast("int").alias("max_salary"),
        floored(F.max("top"), 0).cast("int").alias("max_salary_unfiltered"),
    )
