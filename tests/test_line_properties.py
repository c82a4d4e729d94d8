"""Line validation against a plain-Python statement of the dialect, on random lines."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paysift import jobs
from paysift.plans import loader, schema_check
from paysift.schemas import SchemaError
from tests.helpers import lines_df

INT_RANGE = (-(2**31), 2**31 - 1)
LONG_RANGE = (-(2**63), 2**63 - 1)


def split_like_exports(value: str) -> list[str]:
    parts = value.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected(value: str):
    """(n_fields, reason, field) for an invalid non-empty line, None when valid."""
    fields = split_like_exports(value)
    if len(fields) != 4:
        return (len(fields), "field_count", None)
    for i, f in enumerate(fields):
        if f == "":
            return (4, "empty_field", i)
        lo, hi = LONG_RANGE if i == 3 else INT_RANGE
        if not re.fullmatch(r"[+-]?[0-9]+", f, flags=re.ASCII) or not lo <= int(f) <= hi:
            return (4, "not_a_number", i)
    return None


# Made-up field texts for random export lines, many deliberately malformed.
pieces = st.one_of(
    st.sampled_from(["", "0", "7", "+7", "-7", "007", "2147483647", "2147483648", "-2147483648",
                     "-2147483649", "9223372036854775807", "9223372036854775808", " 1", "1 ",
                     "1.0", "\"3\"", "x", "٣", "1e3", "+", "-"]),
    st.text(alphabet="0123456789+-. x", max_size=6),
)
lines_strategy = st.lists(
    st.lists(pieces, min_size=0, max_size=6).map(lambda fs: ",".join(fs)), min_size=1, max_size=30
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=lines_strategy)
def test_validation_matches_plain_python(spark, values):
    rows = loader.validate_salary_lines(lines_df(spark, values)).collect()
    got = {r["line_no"]: (r["n_fields"], r["reason"], r["field"]) for r in rows}
    want = {i + 1: expected(v) for i, v in enumerate(values) if v != "" and expected(v) is not None}
    assert got == want
    valid = [v for v in values if v != "" and expected(v) is None]
    parsed = loader.parse_valid_lines(lines_df(spark, values)).collect()
    assert sorted(tuple(r) for r in parsed) == sorted(tuple(int(x) for x in split_like_exports(v)) for v in valid)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rejected_report_is_a_hash_aggregate_without_sorts(spark, tables):
    plan = _plan(jobs.rejected_salary_files(spark, tables))
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "Sort [" not in plan
    assert plan.count("Exchange") == 1


def test_accepted_rows_drop_rejected_files_by_broadcast(spark, tables, scratch):
    lines = jobs.table(spark, tables, "salary_lines")
    loader.rejected_files(lines).write.parquet(scratch + "/rejected")
    plan = _plan(loader.accepted_rows(lines, spark.read.parquet(scratch + "/rejected")))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange") == 1  # the broadcast of the small report only


def test_no_python_evaluation_in_any_batch_query(spark, tables):
    for name in ("max_salary_by_department", "multi_department_employees", "max_salary_by_year",
                 "max_salary_summary", "validate_salary_lines", "validate_profile_lines",
                 "cast_to_schema", "max_rate_by_grade", "single_grade_employees", "check_field_count"):
        plan = _plan(getattr(jobs, name)(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_check_input_schema_flags_mismatches(spark, tables, scratch):
    declared = jobs.table(spark, tables, "schema_columns")
    stored = spark.createDataFrame([(1, 2, 3)], "employee_id int, department_id bigint, extra int")
    rows = {r["column_name"]: (r["declared_type"], r["found_type"], r["ok"])
            for r in schema_check.check_input_schema(spark, stored, declared).collect()}
    assert rows == {
        "employee_id": ("int", "int", True),
        "department_id": ("int", "bigint", False),
        "salary": ("int", None, False),
        "timpestamp": ("bigint", None, False),
    }
    good = jobs.table(spark, tables, "salary_records")
    schema_check.require_input_schema(spark, good, declared)
    with pytest.raises(SchemaError, match="department_id"):
        schema_check.require_input_schema(spark, stored, declared)


def test_resolve_marks_whole_schema_unusable(spark):
    cols = spark.createDataFrame(
        [("s", 0, "a", "long", False), ("s", 1, "b", "fixed", True), ("t", 0, "c", "enum", True)],
        "schema_name string, field_no int, column_name string, avro_type string, nullable boolean",
    )
    got = {(r["schema_name"], r["field_no"]): (r["spark_type"], r["usable"])
           for r in schema_check.resolve_declared_schema(cols).collect()}
    assert got == {("s", 0): ("bigint", False), ("s", 1): (None, False), ("t", 0): ("string", True)}


int32 = st.integers(*INT_RANGE)
int64 = st.integers(*LONG_RANGE)


def spell(n: int, plus: bool, zeros: int) -> str:
    sign = "-" if n < 0 else ("+" if plus else "")
    return sign + "0" * zeros + str(abs(n))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(int32, int32, int32, int64), min_size=1, max_size=20),
    plus=st.booleans(),
    zeros=st.integers(0, 3),
    trailing=st.integers(0, 2),
)
def test_valid_rows_survive_a_text_round_trip(spark, rows, plus, zeros, trailing):
    values = [",".join(spell(v, plus, zeros) for v in r) + "," * trailing for r in rows] + [""]
    parsed = loader.parse_valid_lines(lines_df(spark, values)).collect()
    assert sorted(tuple(r) for r in parsed) == sorted(rows)


def test_quarantine_load_has_no_shuffle(spark, tables):
    lines = jobs.table(spark, tables, "salary_lines")
    assert "Exchange" not in _plan(loader.parse_valid_lines(lines))
    assert "Exchange" not in _plan(loader.validate_salary_lines(lines))


def test_check_input_schema_matches_names_exactly(spark, tables):
    declared = jobs.table(spark, tables, "schema_columns")
    stored = spark.createDataFrame([(1, 2, 3, 4)], "employee_id int, department_id int, Salary int, timpestamp bigint")
    rows = {r["column_name"]: (r["found_type"], r["ok"])
            for r in schema_check.check_input_schema(spark, stored, declared).collect()}
    assert rows["salary"] == (None, False)
    assert rows["employee_id"] == ("int", True)
