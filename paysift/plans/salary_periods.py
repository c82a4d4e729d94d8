"""Salary records over time: periods per employee, and payroll per department.

A record says which department and salary an employee has from its timestamp on.
Both queries order an employee's records in steps of bounded size, since one
employee (a pool account, say) may hold a large share of the table: timestamps are
whole seconds, so a day holds at most 86,400 different ones, and the years up to
9999 hold under 3 million days and 100,000 months.

Each ``*_SQL`` constant is the same query in DuckDB SQL over ``salary_records``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.operators.groups import require_not_null
from paysift.plans.salary import END_OF_YEAR_9999
from paysift.schemas import SALARY_QUERY_COLUMNS, require_columns

_STATES_CTE = """
WITH states AS (
  SELECT employee_id, timpestamp, department_id, salary
  FROM salary_records WHERE timpestamp >= 0 AND timpestamp < 253402300800
  QUALIFY row_number() OVER (PARTITION BY employee_id, timpestamp ORDER BY salary DESC, department_id DESC) = 1
)
"""

SALARY_PERIODS_SQL = (
    _STATES_CTE
    + """, changes AS (
  SELECT * FROM states
  QUALIFY (department_id, salary) IS DISTINCT FROM
          lag((department_id, salary)) OVER (PARTITION BY employee_id ORDER BY timpestamp)
)
SELECT employee_id, department_id, salary, timpestamp AS valid_from,
       lead(timpestamp) OVER (PARTITION BY employee_id ORDER BY timpestamp) AS valid_to
FROM changes
"""
)

DEPARTMENT_PAYROLL_BY_MONTH_SQL = (
    _STATES_CTE
    + """, dated AS (
  SELECT *, DATE '1970-01-01' + CAST(timpestamp // 86400 AS INTEGER) AS day FROM states
), month_ends AS (
  SELECT employee_id, CAST(year(day) * 100 + month(day) AS INTEGER) AS month, department_id, salary FROM dated
  QUALIFY row_number() OVER (PARTITION BY employee_id, year(day), month(day) ORDER BY timpestamp DESC) = 1
), stays AS (
  SELECT *, lead(month) OVER (PARTITION BY employee_id ORDER BY month) AS until FROM month_ends
), months AS (
  SELECT department_id, month FROM stays UNION SELECT department_id, until FROM stays WHERE until IS NOT NULL
), totals AS (
  SELECT m.department_id, m.month, count(s.employee_id) AS n_employees,
         coalesce(sum(greatest(s.salary, 0)), 0)::BIGINT AS payroll
  FROM months m LEFT JOIN stays s
    ON s.department_id = m.department_id AND s.month <= m.month AND (s.until IS NULL OR m.month < s.until)
  GROUP BY ALL
)
SELECT * FROM totals
QUALIFY (n_employees, payroll) IS DISTINCT FROM
        coalesce(lag((n_employees, payroll)) OVER (PARTITION BY department_id ORDER BY month), (0, 0))
"""
)


def _dated_records(es: DataFrame) -> DataFrame:
    """Records from 1970 to 9999; others, such as timestamps in milliseconds, are left out."""
    require_columns(es.schema, SALARY_QUERY_COLUMNS)
    columns = ["employee_id", "department_id", "salary", "timpestamp"]
    rows = require_not_null(es.select(*columns), *columns)
    return rows.where((F.col("timpestamp") >= 0) & (F.col("timpestamp") < F.lit(END_OF_YEAR_9999)))


def _day(timestamp: Column | str) -> Column:
    return F.floor(F.col(timestamp) / F.lit(86400)).cast("int")


def salary_periods(es: DataFrame) -> DataFrame:
    """The history of each employee: which department and salary applied from when until when.

    Of several records in one second the one with the highest salary counts, then
    the highest department. Records in a row with the same department and salary are
    one period. ``valid_to`` is the start of the employee's next period, NULL for
    the last one.

    Changes are found within each day first. One narrow row per employee and day
    then tells whether the day's first record changes anything, and when the next
    period after the day starts.
    """
    states = _dated_records(es).groupBy("employee_id", "timpestamp").agg(
        F.max(F.struct("salary", "department_id")).alias("state")
    )
    event = F.struct(F.col("timpestamp").alias("since"), "state")
    days = (
        states.groupBy("employee_id", _day("timpestamp").alias("day"))
        .agg(F.sort_array(F.collect_list(event)).alias("events"))
        .select("employee_id", "day", F.filter(
            "events", lambda e, i: ~e["state"].eqNullSafe(F.get("events", i - 1)["state"])
        ).alias("changes"))
        # Without this the join below filters one of its sides only, and Spark reads the table for each.
        .where("employee_id IS NOT NULL AND day IS NOT NULL")
    )

    ascending = Window.partitionBy("employee_id").orderBy("day")
    later_days = Window.partitionBy("employee_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    first, second = F.get("changes", F.lit(0)), F.get("changes", F.lit(1))
    edges = (
        days.select("employee_id", "day", first.alias("first"), second["since"].alias("second"),
                    F.element_at("changes", -1)["state"].alias("last"))
        .withColumn("before", F.lag("last").over(ascending))
        .withColumn("start", F.when(F.col("first.state").eqNullSafe(F.col("before")), F.col("second"))
                    .otherwise(F.col("first.since")))
        .withColumn("next_start", F.last("start", ignorenulls=True).over(later_days))
        .where(F.col("start").isNotNull())
        .select("employee_id", "day", "start", "next_start")
    )

    periods = days.join(edges, ["employee_id", "day"]).select(
        "employee_id", "next_start", F.filter("changes", lambda e: e["since"] >= F.col("start")).alias("starts")
    )
    return periods.select("employee_id", F.inline(F.transform("starts", lambda e, i: F.struct(
        e["state"]["department_id"].alias("department_id"),
        e["state"]["salary"].alias("salary"),
        e["since"].alias("valid_from"),
        F.coalesce(F.get("starts", i + 1)["since"], F.col("next_start")).alias("valid_to"),
    ))))


def department_payroll_by_month(es: DataFrame) -> DataFrame:
    """Headcount and payroll of each department at the end of each month that changes them.

    An employee stays in the department of its latest record, with that record's
    salary (0 if negative), until a newer one. Each employee's month ends become
    moves into and out of departments, which are summed per department and month and
    then added up over the months. A department that its last employee leaves gets a
    row with zeros.
    """
    date = F.date_from_unix_date(_day("timpestamp"))
    month_ends = (
        _dated_records(es)
        .groupBy("employee_id", (F.year(date) * 100 + F.month(date)).alias("month"))
        .agg(F.max(F.struct("timpestamp", "salary", "department_id")).alias("now"))
        .withColumn("before", F.lag("now").over(Window.partitionBy("employee_id").orderBy("month")))
    )

    def move(state: str, sign: int) -> Column:
        return F.struct(
            F.col(f"{state}.department_id").alias("department_id"),
            F.lit(sign).alias("heads"),
            (F.lit(sign) * F.greatest(F.col(f"{state}.salary"), F.lit(0)).cast("long")).alias("pay"),
        )

    moves = month_ends.select("month", F.inline(F.array(move("now", 1), move("before", -1))))
    changes = (
        moves.where(F.col("department_id").isNotNull())
        .groupBy("department_id", "month")
        .agg(F.sum("heads").alias("heads"), F.sum("pay").alias("pay"))
        .where((F.col("heads") != 0) | (F.col("pay") != 0))
    )
    so_far = Window.partitionBy("department_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "department_id", "month",
        F.sum("heads").over(so_far).alias("n_employees"), F.sum("pay").over(so_far).alias("payroll"),
    )
