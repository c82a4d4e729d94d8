"""Salary periods, department payroll, pay bands and the store of current profiles."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from paysift.operators.quartiles import exact_quartiles
from paysift.plans import current_profiles as store
from paysift.plans.payroll_profiles import payroll_profile_audit
from paysift.plans.salary_periods import department_payroll_by_month, salary_periods
from tests.helpers import bag, duckdb_rows, records

DAY = 86400


def test_periods_join_equal_records_across_days_and_resolve_ties(spark):
    rows = [
        (1, 1, 10, 5), (1, 1, 10, 9), (1, 1, 10, 3 * DAY), (1, 2, 10, 3 * DAY + 1), (1, 1, 10, 9 * DAY),
        (1, 1, 10, 9 * DAY), (1, 9, 5, 9 * DAY), (1, 1, 10, 20 * DAY),  # the lower salary of one second is ignored
        (0, 3, -5, 7), (-4, 3, 0, -1), (-4, 3, 0, 253402300800),  # outside the calendar
    ]
    got = salary_periods(records(spark, rows, 3))
    assert got.columns == ["employee_id", "department_id", "salary", "valid_from", "valid_to"]
    assert sorted(tuple(r) for r in got.where("employee_id = 1").collect()) == [
        (1, 1, 10, 5, 3 * DAY + 1), (1, 1, 10, 9 * DAY, None), (1, 2, 10, 3 * DAY + 1, 9 * DAY),
    ]
    assert [tuple(r) for r in got.where("employee_id < 1").collect()] == [(0, 3, -5, 7, None)]


def test_periods_of_one_employee_match_a_sweep_over_its_records(spark):
    rng = random.Random(4)
    rows = [(7, rng.randint(1, 2), rng.randint(1, 2), rng.randrange(40 * DAY)) for _ in range(1500)]
    latest = {}
    for _, department, salary, ts in rows:
        latest[ts] = max(latest.get(ts, (0, 0)), (salary, department))
    want = []
    for ts in sorted(latest):
        if not want or want[-1][:2] != latest[ts]:
            want.append((*latest[ts], ts))
    got = salary_periods(records(spark, rows, 4)).orderBy("valid_from").collect()
    assert [(r.salary, r.department_id, r.valid_from) for r in got] == want
    assert [r.valid_to for r in got] == [w[2] for w in want[1:]] + [None]


def test_payroll_follows_a_move_and_an_emptied_department(spark):
    january, march = 10 * DAY, 65 * DAY
    rows = [(1, 1, 100, january), (2, 1, -50, january), (1, 2, 120, march), (2, 2, 30, march), (2, 2, 30, 100 * DAY)]
    got = sorted(tuple(r) for r in department_payroll_by_month(records(spark, rows)).collect())
    assert got == [(1, 197001, 2, 100), (1, 197003, 0, 0), (2, 197003, 2, 150)]


def test_audit_ignores_unknown_activity(spark):
    es = records(spark, [(1, 1, 10), (2, 1, 10), (3, 1, 10), (4, 1, 0), (5, 1, 10)])
    shown = [(2, False), (2, None), (3, None), (4, True), (5, False), (5, True), (6, True), (7, False)]
    profiles = spark.createDataFrame(shown, "employee_id int, active boolean")
    got = sorted(tuple(r) for r in payroll_profile_audit(es, profiles).collect())
    assert got == [(1, "no_profile", 10), (2, "inactive", 10), (4, "unpaid", 0), (6, "unpaid", 0)]


def test_quartiles_across_bands_and_copies(spark):
    rng = random.Random(1)
    groups = {k: [rng.choice([-70_000, 5, 6, 2**31 - 1, rng.randint(-(2**31), 2**31 - 1)]) for _ in range(n)]
              for k, n in [(1, 1), (2, 2), (3, 7), (4, 400), (None, 5)]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [(5, None)]
    df = spark.createDataFrame(rows, "grade int, salary int")
    got = {r[0]: tuple(r)[1:] for r in exact_quartiles(df, "grade", "salary").collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        want = statistics.quantiles(values, method="inclusive") if len(values) > 1 else values * 3
        assert got[k] == pytest.approx((len(values), *want))


def profile_lines(spark, rows):
    return spark.createDataFrame(
        [(f, n, dt.datetime(2020, 1, day), v) for f, n, day, v in rows],
        "source_file string, line_no bigint, arrived_at timestamp, value string",
    )


def test_profiles_updated_in_any_order_equal_a_rebuild(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{folder}/profile_lines.parquet")
    part = F.crc32("source_file") % 3
    for k in (2, 0, 1, 0):  # one part comes twice
        got = store.update_current_profiles(spark, lines.where(part == k), scratch)
    columns, want = duckdb_rows(folder, store.CURRENT_PROFILES_SQL)
    assert got.columns == columns
    assert bag(got.collect()) == bag(want)
    rejected = store.rejected_lines(spark, scratch)
    assert rejected.count() == rejected.select("source_file", "line_no").distinct().count() > 0


def test_a_stopped_update_leaves_the_earlier_profiles(spark, scratch):
    # Made-up export lines; the newer line for employee 1 is complete, the broken one never counts.
    first = profile_lines(spark, [("a.csv", 1, 1, "1,true,3,,,1.5,Clerk"), ("a.csv", 2, 1, "2,true,4,,,,Clerk")])
    later = profile_lines(spark, [("b.csv", 1, 2, "1,,,,,,Planner"), ("b.csv", 2, 3, "2,true,x,,,,Clerk")])
    store.update_current_profiles(spark, first, scratch)
    os.makedirs(f"{scratch}/version=1/profiles")  # as an update leaves it that stops before its end
    assert {r.title for r in store.current_profiles(spark, scratch).collect()} == {"Clerk"}
    got = store.update_current_profiles(spark, later, scratch).orderBy("employee_id").collect()
    assert [(r.employee_id, r.grade, r.title) for r in got] == [(1, None, "Planner"), (2, 4, "Clerk")]
    assert [(r.source_file, r.line_no, r.column) for r in store.rejected_lines(spark, scratch).collect()] == [
        ("b.csv", 2, "grade")
    ]
