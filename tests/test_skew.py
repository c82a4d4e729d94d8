"""Hot keys: one employee or one export file holding a third of all rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paysift.plans import loader, salary
from tests.helpers import bag, records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _skewed_rows(n=30_000, seed=7):
    rng = random.Random(seed)
    rows = [(1, 1, rng.randint(-100, 90_000)) for _ in range(n // 3)]
    rows += [(rng.randint(2, 3000), rng.choice([1, 2, 3, 4] if rng.random() < 0.1 else [5]), rng.randint(-10, 100_000))
             for _ in range(n - n // 3)]
    rng.shuffle(rows)
    return rows


def test_hot_employee_result_and_map_side_combine(spark):
    rows = _skewed_rows()
    df = records(spark, rows, partitions=8)
    per = {}
    for e, d, s in rows:
        lo, hi, top = per.get(e, (d, d, s))
        per[e] = (min(lo, d), max(hi, d), max(top, s))
    kept = [(e if top > 0 else 0, max(top, 0)) for e, (lo, hi, top) in per.items() if lo == hi]
    assert bag(salary.max_salary_by_employee(df).collect()) == bag(kept)
    assert salary.max_salary(df).collect()[0]["max_salary"] == max(s for _, s in kept)
    plan = _plan(salary.max_salary(df))
    # min/max are combined per input partition before the exchange on employee_id.
    exchange = plan.index("Exchange hashpartitioning(employee_id")
    assert "partial_min(department_id" in plan[exchange:]
    assert "collect_set" not in plan and "collect_list" not in plan and "Window" not in plan


def test_hot_file_report_combines_before_the_shuffle(spark):
    rng = random.Random(3)
    # Made-up export lines for the test, some deliberately malformed.
    hot = [("hot.csv", i + 1, rng.choice(["1,1,10,5", "2,2,20,5", "", "x,1,1,1"])) for i in range(9000)]
    cold = [(f"f{i % 40}.csv", i + 1, "3,3,30,5") for i in range(18_000)]
    lines = spark.createDataFrame(hot + cold, "source_file string, line_no bigint, value string").repartition(8)
    report = loader.rejected_files(lines)
    rows = report.collect()
    bad = [ln for _, ln, v in hot if v == "x,1,1,1"]
    assert [(r["source_file"], r["n_lines"], r["n_invalid"], r["first_bad_line"], r["reason"]) for r in rows] == [
        ("hot.csv", 9000, len(bad), min(bad), "not_a_number")
    ]
    plan = _plan(report)
    assert "partial_count" in plan[plan.index("Exchange hashpartitioning(source_file"):]
    assert "SortAggregate" not in plan
    assert report.where(F.col("n_invalid") > 0).count() == 1
