"""The text loader: dialect, line checks, conversions and the two load policies."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.operators.lines import cast_to_schema, check_field_count, empty_to_null, require_field_count
from paysift.plans import loader
from paysift.plans.profiles import validate_profile_lines
from paysift.schemas import EMPLOYEE_SALARY, STAFF_PROFILE, SchemaError, declared_schema
from paysift.sources.lines import csv_scan
from tests.helpers import bag, lines_df


def reasons(spark, values):
    rows = loader.validate_salary_lines(lines_df(spark, values)).orderBy("line_no").collect()
    by_line = {r["line_no"]: (r["n_fields"], r["reason"], r["field"]) for r in rows}
    return [by_line.get(i + 1) for i in range(len(values))]


# Made-up export lines for the test, most of them deliberately malformed.
SALARY_LINES = [
    ("", None),
    ("1,2,3,4,,", None),
    ("+1,002,-3,4", None),
    ("1,2,3", (3, "field_count", None)),
    ("1,2,3,", (3, "field_count", None)),
    ("1,2,3,4,5", (5, "field_count", None)),
    (",,,", (0, "field_count", None)),
    (" ", (1, "field_count", None)),
    ('"1",2,3,4', (4, "not_a_number", 0)),
    ("employee_id,department_id,salary,timpestamp", (4, "not_a_number", 0)),
    ("1,2, 3,4", (4, "not_a_number", 2)),
    ("1,2,3.0,4", (4, "not_a_number", 2)),
    ("1,2,2147483648,4", (4, "not_a_number", 2)),
    ("1,2,3,9223372036854775808", (4, "not_a_number", 3)),
    ("1,2,3,9223372036854775807", None),
    ("1,,3,4", (4, "empty_field", 1)),
    ("1,,x,4", (4, "empty_field", 1)),
    ("x,,3,4", (4, "not_a_number", 0)),
    ("١,2,3,4", (4, "not_a_number", 0)),
    ("1;2;3;4", (1, "field_count", None)),
    (",1,2,3", (4, "empty_field", 0)),
]


def test_salary_line_reasons(spark):
    values = [v for v, _ in SALARY_LINES]
    assert reasons(spark, values) == [want for _, want in SALARY_LINES]


def test_csv_scan_and_field_count(spark):
    df = lines_df(spark, ["1,2,3,4,,", "", ",,,", " ", '"a", b ,', "1,,3,4"])
    fields = {r["line_no"]: r["fields"] for r in csv_scan(df).collect()}
    assert fields == {1: ["1", "2", "3", "4"], 3: [], 4: [" "], 5: ['"a"', " b "], 6: ["1", "", "3", "4"]}
    counts = {r["line_no"]: (r["n_fields"], r["ok"]) for r in check_field_count(df, 4).collect()}
    assert counts == {1: (4, True), 3: (0, False), 4: (1, False), 5: (2, False), 6: (4, True)}


def test_require_field_count_fails_on_bad_line(spark):
    assert require_field_count(lines_df(spark, ["1,2,3,4", ""]), 4).count() == 1
    with pytest.raises(PySparkException, match="line 2: .* 4 fields.* 3: 1,2,3"):
        require_field_count(lines_df(spark, ["1,2,3,4", "1,2,3"]), 4).collect()


NULLABLE = T.StructType(
    [
        T.StructField("b", T.BooleanType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("l", T.LongType()),
        T.StructField("f", T.FloatType()),
        T.StructField("d", T.DoubleType()),
        T.StructField("s", T.StringType()),
    ]
)


def converted(spark, values, schema=NULLABLE):
    rows = cast_to_schema(lines_df(spark, values), schema).orderBy("line_no").collect()
    return [tuple(r)[2:] for r in rows]


def test_conversions_of_all_types(spark):
    # Made-up lines for the test, some deliberately unconvertible.
    got = converted(
        spark,
        [
            "TRUE,1,2,1.5,2.5,x",
            'yes,1,2,1.5f,0x1p3,"x"',
            ",,,,,x",
            "true,1,2,1.5,inf,x",
            "true,1,2,1.5,2.5,",
            "tRuE,+7,-0,  NaN ,-Infinity,  padded  ",
            "1,1,2,0x1.4p5,1e3d,x",
            "false,1,2,nan,1,x",
            "false,1,2,1,Inf,x",
        ],
    )
    assert got[0] == (True, 1, 2, 1.5, 2.5, "x", None)
    assert got[1] == (False, 1, 2, 1.5, 8.0, '"x"', None)
    assert got[2] == (None, None, None, None, None, "x", None)
    assert got[3] == (None,) * 6 + ("d",)
    # "true,1,2,1.5,2.5," has five fields: no row in a six-field conversion.
    assert got[4][0] is True and got[4][1] == 7 and got[4][2] == 0
    assert math.isnan(got[4][3]) and got[4][4] == float("-inf") and got[4][5] == "  padded  "
    assert got[5] == (False, 1, 2, 40.0, 1000.0, "x", None)
    assert got[6] == (None,) * 6 + ("f",)
    assert got[7] == (None,) * 6 + ("d",)
    assert len(got) == 8


def test_float_is_rounded_to_32_bits(spark):
    (row,) = converted(spark, ["true,1,2,0.1,0.1,x"])
    assert row[3] == pytest.approx(0.10000000149011612, abs=0) and row[4] == 0.1


def test_empty_to_null_keeps_spaces(spark):
    rows = empty_to_null(lines_df(spark, ["1,,3, ,5,6,x", "1,2", "a,b,c,d,e,f,"]), 7).collect()
    assert {r["line_no"]: r["fields"] for r in rows} == {1: ["1", None, "3", " ", "5", "6", "x"]}


def test_profile_line_failures_name_first_column(spark):
    # Made-up profile lines for the test, some deliberately malformed.
    values = [
        "1,true,3,4,0.5,1.5,Lead",
        ",true,3,4,0.5,1.5,Lead",
        "1,true,G7,4,0.5,1.5,Lead",
        "1,true,3,4,inf,oops,Lead",
        "1,true,3,4,0.5,1.5",
        "employee_id,active,grade,badge_no,fte,hourly_rate,title",
        "1,yes,,,,,",
    ]
    rows = validate_profile_lines(lines_df(spark, values)).collect()
    got = {r["line_no"]: (r["n_fields"], r["column"]) for r in rows}
    assert got == {2: (7, "employee_id"), 3: (7, "grade"), 4: (7, "fte"), 5: (6, None), 6: (7, "employee_id"), 7: (2, None)}


def test_declared_schema_rejects_unsupported_types(spark):
    cols = spark.createDataFrame(
        [("ok", 0, "a", "int", False), ("ok", 1, "b", "bytes", True), ("bad", 0, "c", "fixed", True)],
        "schema_name string, field_no int, column_name string, avro_type string, nullable boolean",
    )
    schema = declared_schema(cols, "ok")
    assert [(f.name, f.dataType, f.nullable) for f in schema.fields] == [
        ("a", T.IntegerType(), False), ("b", T.BinaryType(), True)
    ]
    with pytest.raises(SchemaError, match="fixed"):
        declared_schema(cols, "bad")


def _files_table(spark, files):
    rows = [(name, i + 1, v) for name, values in files.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string")


# Made-up export files for the test; the "bad" ones hold deliberately malformed lines.
FILES = {
    "good.csv": ["1,1,10,5", "+2,02,20,5", "1,1,10,5", ""],
    "bad.csv": ["3,3,30,5", "4,4,4.5,5", "5,,50,5", "6,6,60", ""],
    "bad-resend.csv": ["3,3,30,5", "4,4,4.5,5", "5,,50,5", "6,6,60", ""],
    "header.csv": ["employee_id,department_id,salary,timpestamp", "7,7,70,5", ""],
}


def test_strict_load_rejects_whole_files(spark, scratch):
    lines = _files_table(spark, FILES)
    result = loader.csv_to_parquet(spark, lines, os.path.join(scratch, "rows"), os.path.join(scratch, "rejected"))
    assert bag(result.rows.collect()) == bag([(1, 1, 10, 5), (2, 2, 20, 5), (1, 1, 10, 5)])
    assert [f.name for f in result.rows.schema.fields] == [f.name for f in EMPLOYEE_SALARY.fields]
    assert bag(result.rejected.collect()) == bag(
        [("bad.csv", 5, 3, 2, "not_a_number"), ("bad-resend.csv", 5, 3, 2, "not_a_number"), ("header.csv", 3, 1, 1, "not_a_number")]
    )
    parts = [n for n in os.listdir(os.path.join(scratch, "rows")) if n.startswith("part-")]
    assert parts and all(".snappy." in n for n in parts)
    with pytest.raises(FileExistsError):
        loader.csv_to_parquet(spark, lines, os.path.join(scratch, "rows"), os.path.join(scratch, "other"))


def test_quarantine_load_accounts_for_every_line(spark, scratch):
    lines = _files_table(spark, FILES)
    result = loader.csv_to_parquet_quarantine(spark, lines, os.path.join(scratch, "rows"), os.path.join(scratch, "q"))
    quarantined = result.rejected.collect()
    empty = lines.where(F.length("value") == 0).count()
    assert result.rows.count() + len(quarantined) + empty == lines.count()
    assert bag((r["source_file"], r["line_no"], r["reason"]) for r in quarantined) == bag(
        [("bad.csv", 2, "not_a_number"), ("bad.csv", 3, "empty_field"), ("bad.csv", 4, "field_count"),
         ("bad-resend.csv", 2, "not_a_number"), ("bad-resend.csv", 3, "empty_field"),
         ("bad-resend.csv", 4, "field_count"), ("header.csv", 1, "not_a_number")]
    )


def test_profile_schema_binds_by_position(spark):
    assert [f.name for f in STAFF_PROFILE.fields][:2] == ["employee_id", "active"]
    rows = converted(spark, ["12, Lead ,3,4,0.5,1.5, Lead "], STAFF_PROFILE)
    # " Lead " is not "true": false. Title keeps its spaces.
    assert rows == [(12, False, 3, 4, 0.5, 1.5, " Lead ", None)]


def test_load_summary_counts(spark):
    summary = loader.load_summary(_files_table(spark, FILES)).collect()
    assert [tuple(r) for r in summary] == [(4, 17, 4, 6, 2, 2, 3, 3, 3)]
    assert summary[0].asDict()["n_loaded_rows"] == 3
    empty = loader.load_summary(_files_table(spark, {})).collect()
    assert [tuple(r) for r in empty] == [(0,) * 9]


def test_require_conversion_fails_on_first_bad_line(spark):
    from paysift.operators.lines import require_conversion

    ok = require_conversion(lines_df(spark, ["1,2,3,4", "", "+5,6,7,8,"]), EMPLOYEE_SALARY).collect()
    assert sorted(tuple(r) for r in ok) == [(1, 2, 3, 4), (5, 6, 7, 8)]
    with pytest.raises(PySparkException, match="line 2 of exports/test.csv does not load: not_a_number in salary"):
        require_conversion(lines_df(spark, ["1,2,3,4", "1,2,x,4"]), EMPLOYEE_SALARY).collect()


def test_profile_load_summary_counts(spark):
    from paysift.plans.profiles import profile_load_summary

    lines = _files_table(spark, {
        "a.csv": ["1,true,3,4,0.5,1.5,Lead", "", "x,true,3,4,0.5,1.5,Lead", "1,2"],
        "b.csv": ["2,no,,,,,t", "3,no,1,1,inf,1,t", ""],
    })
    assert [tuple(r) for r in profile_load_summary(lines).collect()] == [(2, 7, 2, 2, 1, 2)]
    empty = profile_load_summary(_files_table(spark, {})).collect()
    assert [tuple(r) for r in empty] == [(0,) * 6]


def test_schema_from_avro_document():
    from paysift.schemas import schema_from_avro

    document = """{"type": "record", "name": "EmployeeSalary", "namespace": "example",
      "fields": [{"name": "employee_id", "type": ["int"]}, {"name": "department_id", "type": ["int"]},
                 {"name": "salary", "type": ["int"]}, {"name": "timpestamp", "type": ["long"]}]}"""
    assert schema_from_avro(document) == EMPLOYEE_SALARY
    nullable = schema_from_avro('{"type": "record", "name": "r", "fields": ['
                                '{"name": "t", "type": ["null", "string"]}, {"name": "b", "type": "bytes"}]}')
    assert [(f.name, f.dataType, f.nullable) for f in nullable.fields] == [
        ("t", T.StringType(), True), ("b", T.BinaryType(), False)
    ]
    with pytest.raises(SchemaError, match="chip"):
        schema_from_avro('{"type": "record", "name": "r", "fields": ['
                         '{"name": "chip", "type": {"type": "fixed", "name": "c", "size": 4}}]}')
    with pytest.raises(SchemaError):
        schema_from_avro('{"type": "record", "name": "r", "fields": [{"name": "x", "type": ["int", "string"]}]}')
