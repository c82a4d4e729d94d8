"""The salary query: edge cases, invariance properties and plan shape."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paysift.operators.groups import global_max, max_by_key, project_columns, single_valued_groups
from paysift.plans import salary
from tests.helpers import bag, records


def by_employee(spark, rows, partitions=None):
    return bag(salary.max_salary_by_employee(records(spark, rows, partitions)).collect())


def flagship(spark, rows, partitions=None):
    return [tuple(r) for r in salary.max_salary(records(spark, rows, partitions)).collect()]


def brute_force(rows):
    """The query by hand: group, keep single-department employees, floor at 0."""
    groups = {}
    for e, d, s in rows:
        groups.setdefault(e, []).append((d, s))
    per = []
    for e, items in groups.items():
        if len({d for d, _ in items}) == 1:
            top = max(0, max(s for _, s in items))
            per.append((e if top > 0 else 0, top))
    return per, ([("MaxSalary", max(s for _, s in per))] if per else [])


CASES = [
    ("empty", [], [], []),
    ("all dropped", [(1, 1, 10), (1, 2, 20)], [], []),
    ("non-positive", [(1, 7, -5), (2, 8, 0)], [(0, 0), (0, 0)], [("MaxSalary", 0)]),
    ("mixed sign", [(1, 7, -5), (1, 7, 9)], [(1, 9)], [("MaxSalary", 9)]),
    ("split conflict", [(1, 1, 10), (1, 2, 20), (1, 1, 99), (2, 1, 5)], [(2, 5)], [("MaxSalary", 5)]),
    ("ties", [(1, 1, 50), (1, 1, 50), (2, 2, 50)], [(1, 50), (2, 50)], [("MaxSalary", 50)]),
    (
        "bounds",
        [(0, 0, 2147483647), (-1, -1, 1), (3, 1000, -2147483648), (3, 1000, 2)],
        [(-1, 1), (0, 2147483647), (3, 2)],
        [("MaxSalary", 2147483647)],
    ),
]


@pytest.mark.parametrize("name,rows,per_employee,result", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("partitions", [None, 1, 3])
def test_edge_cases(spark, name, rows, per_employee, result, partitions):
    assert by_employee(spark, rows, partitions) == bag(per_employee)
    assert flagship(spark, rows, partitions) == result


def test_golden_fixture(spark):
    # The four-row sample: employee 535 is in two departments and is dropped.
    rows = [(423, 5, 45000), (535, 3, 65000), (423, 5, 55000), (535, 2, 65000)]
    assert flagship(spark, rows) == [("MaxSalary", 55000)]
    assert by_employee(spark, rows) == bag([(423, 55000)])


def test_one_row_per_partition_split_conflict(spark):
    # Every row in its own partition: the conflict must still drop employee 1.
    rows = [(1, 1, 10), (1, 2, 20), (1, 1, 99), (2, 1, 5)]
    assert flagship(spark, rows, partitions=4) == [("MaxSalary", 5)]


@pytest.mark.parametrize("column", ["employee_id", "department_id", "salary"])
def test_null_in_query_column_fails(spark, column):
    df = records(spark, [(1, 1, 10), (2, 2, 20)]).withColumn(
        column, F.when(F.col("employee_id") == 2, F.lit(None)).otherwise(F.col(column))
    )
    with pytest.raises(PySparkException):
        salary.max_salary(df).collect()


def test_null_timestamp_is_harmless(spark):
    df = records(spark, [(1, 1, 10)]).withColumn("timpestamp", F.lit(None).cast("bigint"))
    assert [tuple(r) for r in salary.max_salary(df).collect()] == [("MaxSalary", 10)]


def test_missing_or_mistyped_column_fails(spark):
    df = records(spark, [(1, 1, 10)])
    with pytest.raises(ValueError):
        salary.max_salary(df.drop("salary"))
    with pytest.raises(ValueError):
        salary.max_salary(df.withColumn("salary", F.col("salary").cast("bigint")))


rows_strategy = st.lists(
    st.tuples(st.integers(-3, 6), st.integers(0, 3), st.integers(-100, 100)), max_size=25
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(1, 5), copies=st.integers(1, 2))
def test_matches_brute_force_any_order_split_and_repeats(spark, rows, partitions, copies):
    per, result = brute_force(rows)
    shuffled = list(reversed(rows)) * copies
    assert by_employee(spark, shuffled, partitions) == bag(per)
    assert flagship(spark, shuffled, partitions) == result


def test_generic_operators(spark):
    df = records(spark, [(1, 1, -5), (1, 1, -7), (2, 3, 4), (2, 4, 9)])
    assert bag(single_valued_groups(df, "employee_id", "department_id").collect()) == bag([(1, 1)])
    assert bag(max_by_key(df, "employee_id", "salary").collect()) == bag([(1, 0), (2, 9)])
    assert bag(max_by_key(df, "employee_id", "salary", floor=None).collect()) == bag([(1, -5), (2, 9)])
    assert [tuple(r) for r in global_max(df, "salary").collect()] == [("MaxSalary", 9)]
    assert global_max(df.where("salary > 100"), "salary").collect() == []
    assert project_columns(df, "employee_id", "salary").columns == ["employee_id", "salary"]


def test_variants_on_small_input(spark):
    rows = [(1, 1, 10), (1, 1, 30), (2, 1, -4), (3, 2, 7), (4, 2, 5), (4, 3, 50), (4, 3, 50)]
    df = records(spark, rows)
    assert bag(salary.max_salary_by_department(df).collect()) == bag([(1, 30, 2), (2, 7, 1)])
    assert bag(salary.multi_department_employees(df).collect()) == bag([(4, 2, 3)])
    summary = salary.max_salary_summary(df).collect()
    assert [tuple(r) for r in summary] == [(7, 4, 3, 30, 50)]
    empty = salary.max_salary_summary(records(spark, [])).collect()
    assert [tuple(r) for r in empty] == [(0, 0, 0, None, None)]


def test_by_year_keeps_employee_per_year(spark):
    day = 86400
    y2016, y2017 = 1451606400, 1483228800
    rows = [
        (1, 1, 10, y2016), (1, 2, 20, y2017), (1, 3, 99, y2017 + day),
        (2, 5, -1, y2016 + day), (3, 1, 1000, 1451606400000), (3, 1, 500, -5),
    ]
    df = records(spark, rows)
    assert bag(salary.max_salary_by_year(df).collect()) == bag([(2016, 10)])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_two_exchanges_and_no_python(spark, tables):
    from paysift.jobs import salary_records

    plan = _plan(salary.max_salary(salary_records(spark, tables)))
    assert plan.count("Exchange") == 2
    assert "hashpartitioning(employee_id" in plan
    assert "SinglePartition" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "timpestamp" not in scan.split("ReadSchema")[1]
