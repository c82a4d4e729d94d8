"""Questions that need the salary records and the staff profiles together.

Both tables are reduced to one row per employee before they are joined, so neither
an employee with many records nor one with many profile snapshots weighs on the join.

Each ``*_SQL`` constant is the same query in DuckDB SQL over ``salary_records`` and
``staff_profiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.groups import max_by_key, require_not_null
from paysift.operators.quartiles import exact_quartiles
from paysift.plans.profiles import single_grade_employees

PAYROLL_PROFILE_AUDIT_SQL = """
WITH everyone AS (
  SELECT employee_id FROM salary_records UNION SELECT employee_id FROM staff_profiles
), facts AS (
  SELECT employee_id,
         greatest(coalesce((SELECT max(salary) FROM salary_records r WHERE r.employee_id = e.employee_id), 0), 0) AS salary,
         employee_id IN (SELECT employee_id FROM staff_profiles) AS profiled,
         employee_id IN (SELECT employee_id FROM staff_profiles WHERE active) AS active,
         employee_id IN (SELECT employee_id FROM staff_profiles WHERE NOT active) AS left_once
  FROM everyone e
), judged AS (
  SELECT employee_id,
         CASE WHEN salary > 0 AND NOT profiled THEN 'no_profile'
              WHEN salary > 0 AND left_once AND NOT active THEN 'inactive'
              WHEN salary = 0 AND active THEN 'unpaid' END AS status,
         salary
  FROM facts
)
SELECT * FROM judged WHERE status IS NOT NULL
"""

SALARY_QUARTILES_BY_GRADE_SQL = """
WITH grades AS (
  SELECT employee_id, min(grade) AS grade FROM staff_profiles
  GROUP BY employee_id HAVING count(DISTINCT grade) = 1
), salaries AS (
  SELECT employee_id, greatest(max(salary), 0) AS salary FROM salary_records GROUP BY employee_id
)
SELECT grade, count(*) AS n_employees, quantile_cont(salary::DOUBLE, 0.25) AS q1,
       quantile_cont(salary::DOUBLE, 0.5) AS median, quantile_cont(salary::DOUBLE, 0.75) AS q3
FROM grades JOIN salaries USING (employee_id) GROUP BY grade
"""


def _highest_salaries(es: DataFrame) -> DataFrame:
    """One row per employee with its highest salary, at least 0."""
    return max_by_key(require_not_null(es.select("employee_id", "salary"), "employee_id", "salary"),
                      "employee_id", "salary", floor=0)


def payroll_profile_audit(es: DataFrame, profiles: DataFrame) -> DataFrame:
    """Employees whose pay and profile contradict each other.

    ``no_profile``: paid without any profile. ``inactive``: paid, shown as inactive
    and never as active. ``unpaid``: shown as active but never paid. Someone is paid
    when a salary above 0 is on record. An unknown ``active`` says nothing.
    """
    shown = profiles.groupBy("employee_id").agg(F.max("active").alias("active"), F.lit(True).alias("profiled"))
    both = _highest_salaries(es).join(shown, "employee_id", "full")
    salary = F.coalesce("salary", F.lit(0))
    status = (
        F.when((salary > 0) & F.col("profiled").isNull(), "no_profile")
        .when((salary > 0) & ~F.col("active"), "inactive")
        .when((salary == 0) & F.col("active"), "unpaid")
    )
    return both.select("employee_id", status.alias("status"), salary.alias("salary")).where("status IS NOT NULL")


def salary_quartiles_by_grade(es: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pay bands: the exact quartiles of the highest salaries in each pay grade.

    Employees count once, in the one grade that all their profiles with a grade
    show. Those with several grades, none, or no salary record are left out.
    """
    graded = single_grade_employees(profiles).join(_highest_salaries(es), "employee_id")
    return exact_quartiles(graded, "grade", "salary").withColumnRenamed("n", "n_employees")
