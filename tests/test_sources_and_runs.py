"""Sources, sinks and path-level runs, including the end-to-end golden run."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paysift.plans import runs
from paysift.plans.loader import csv_to_parquet
from paysift.schemas import SchemaError
from paysift.sources.lines import read_text_lines
from paysift.sources.parquet import parquet_scan, parquet_write
from paysift.sources.text import text_kv_write
from tests.helpers import bag, records


def write(path, text, newline=""):
    with open(path, "w", encoding="utf-8", newline=newline) as fh:
        fh.write(text)


def test_golden_run_from_text_files(spark, scratch):
    """Four CSV rows and a blank line, through load, query and text sink."""
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    write(os.path.join(src, "simple.csv"), "423,5,45000,1489939365\n535,3,65000,1489939365\n"
          "423,5,55000,1489939365\n535,2,65000,1489939365\n\n")
    lines = read_text_lines(spark, src)
    loaded = csv_to_parquet(spark, lines, os.path.join(scratch, "es"), os.path.join(scratch, "rejected"))
    assert loaded.rejected.count() == 0
    out = os.path.join(scratch, "out")
    result = runs.run_max_salary(spark, loaded.rows_path, os.path.join(scratch, "tmp"), out, sep=" ")
    assert [tuple(r) for r in result.collect()] == [("MaxSalary", 55000)]
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert text.splitlines() == ["MaxSalary 55000"]
    per_employee = glob.glob(os.path.join(scratch, "tmp", "attempt-*"))
    assert len(per_employee) == 1
    assert bag(spark.read.parquet(per_employee[0]).collect()) == bag([(423, 55000)])


def test_line_numbers_are_exact_across_splits(spark, scratch):
    """Files split over many small input partitions keep exact per-file line numbers."""
    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    expected = []
    for f, n in (("a.csv", 3000), ("b.csv", 17), ("c.csv", 1)):
        values = [f"{f}-{i}," + "x" * (i % 13) for i in range(1, n + 1)]
        write(os.path.join(src, f), "\n".join(values) + "\n")
        expected += [(f, i + 1, v) for i, v in enumerate(values)]
    write(os.path.join(src, "crlf.csv"), "1,2\r\n\r\n3,4\r\n")
    expected += [("crlf.csv", 1, "1,2"), ("crlf.csv", 2, ""), ("crlf.csv", 3, "3,4")]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, src)
        assert lines.rdd.getNumPartitions() > 5
        got = [(os.path.basename(r["source_file"]), r["line_no"], r["value"]) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert bag(got) == bag(expected)


def test_parquet_write_codec_and_dictionary(spark, scratch):
    df = records(spark, [(i % 5, 1, 100, 7) for i in range(200)])
    for codec, dictionary in (("snappy", True), ("uncompressed", False)):
        out = os.path.join(scratch, f"{codec}-{dictionary}")
        parquet_write(df, out, codec=codec, dictionary=dictionary)
        assert bag(spark.read.parquet(out).collect()) == bag(df.collect())
        files = [p for p in glob.glob(os.path.join(out, "part-*")) if os.path.getsize(p) > 0]
        meta = pq.ParquetFile(files[0]).metadata.row_group(0).column(0)
        assert meta.compression == codec.upper()
        assert any("DICTIONARY" in e for e in meta.encodings) == dictionary
    with pytest.raises(Exception):
        parquet_write(df, os.path.join(scratch, "snappy-True"))


def test_text_kv_write_separator(spark, scratch):
    df = spark.createDataFrame([(1, 10), (0, 0), (0, 0), (-1, 2147483647)], "employee_id int, salary int")
    out = os.path.join(scratch, "kv")
    text_kv_write(df, out, "employee_id", "salary", sep="|")
    assert bag(r["value"] for r in spark.read.text(out).collect()) == bag(["1|10", "0|0", "0|0", "-1|2147483647"])
    with pytest.raises(Exception):
        text_kv_write(df, out, "employee_id", "salary")


def test_parquet_scan_checks_stored_schema(spark, scratch):
    good = os.path.join(scratch, "good")
    records(spark, [(1, 2, 3)]).write.parquet(good)
    assert parquet_scan(spark, good).columns == ["employee_id", "department_id", "salary", "timpestamp"]
    missing = os.path.join(scratch, "missing")
    records(spark, [(1, 2, 3)]).drop("salary").write.parquet(missing)
    with pytest.raises(SchemaError, match="salary is missing"):
        parquet_scan(spark, missing)
    widened = os.path.join(scratch, "long")
    records(spark, [(1, 2, 3)]).withColumn("salary", F.col("salary").cast("bigint")).write.parquet(widened)
    with pytest.raises(SchemaError, match="salary is bigint"):
        parquet_scan(spark, widened)


def test_run_reuses_complete_table_and_rebuilds_incomplete(spark, scratch):
    src = os.path.join(scratch, "es")
    records(spark, [(1, 1, 10), (2, 2, 20)]).write.parquet(src)
    tmp = os.path.join(scratch, "tmp")
    runs.run_max_salary(spark, src, tmp, os.path.join(scratch, "o1"))
    first = glob.glob(os.path.join(tmp, "attempt-*"))
    assert len(first) == 1
    # A second run over the same input reuses the complete table.
    result = runs.run_max_salary(spark, src, tmp, os.path.join(scratch, "o2"))
    assert glob.glob(os.path.join(tmp, "attempt-*")) == first
    assert [tuple(r) for r in result.collect()] == [("MaxSalary", 20)]
    # An attempt without its success marker (a stopped run) is never used.
    os.makedirs(os.path.join(tmp, "attempt-99999999T000000-stopped"))
    other = os.path.join(scratch, "es2")
    records(spark, [(1, 1, 10), (2, 2, 30)]).write.parquet(other)
    result = runs.run_max_salary(spark, other, tmp, os.path.join(scratch, "o3"))
    assert [tuple(r) for r in result.collect()] == [("MaxSalary", 30)]
    assert len(glob.glob(os.path.join(tmp, "attempt-*"))) == 3
    with pytest.raises(FileExistsError):
        runs.run_max_salary(spark, src, tmp, os.path.join(scratch, "o1"))


def test_run_writes_no_line_when_nobody_is_kept(spark, scratch):
    src = os.path.join(scratch, "es")
    records(spark, [(1, 1, 10), (1, 2, 20)]).write.parquet(src)
    out = os.path.join(scratch, "out")
    assert runs.run_max_salary(spark, src, os.path.join(scratch, "tmp"), out).collect() == []
    assert "".join(open(p).read() for p in glob.glob(os.path.join(out, "part-*"))) == ""


def test_command_line_runs_the_salary_query(spark, scratch, capsys):
    from paysift import cli

    src = os.path.join(scratch, "es")
    records(spark, [(423, 5, 45000), (535, 3, 65000), (423, 5, 55000), (535, 2, 65000)]).write.parquet(src)
    out = os.path.join(scratch, "out")
    assert cli.main(["max-salary", src, os.path.join(scratch, "tmp"), out, "--sep", " "]) == 0
    assert capsys.readouterr().out.strip() == "MaxSalary 55000"
    text = "".join(open(p).read() for p in glob.glob(os.path.join(out, "part-*")))
    assert text == "MaxSalary 55000\n"


def test_run_without_temporary_folder_and_file_scan(spark, scratch):
    from paysift.sources.lines import csv_scan_files

    src = os.path.join(scratch, "es")
    records(spark, [(1, 1, -3), (2, 1, 0)]).write.parquet(src)
    out = os.path.join(scratch, "out")
    assert [tuple(r) for r in runs.run_max_salary(spark, src, None, out).collect()] == [("MaxSalary", 0)]
    assert "".join(open(p).read() for p in glob.glob(os.path.join(out, "part-*"))) == "MaxSalary\t0\n"
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    write(os.path.join(files, "x.csv"), "1,2,,\n\n,a\n")
    got = sorted((r["line_no"], r["fields"]) for r in csv_scan_files(spark, files).collect())
    assert got == [(1, ["1", "2"]), (3, ["", "a"])]


def test_command_line_loads_export_files(spark, scratch, capsys):
    from paysift import cli

    # Made-up export files for the test; bad.csv holds a deliberately malformed line.
    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    write(os.path.join(exports, "ok.csv"), "1,1,10,5\n2,2,20,5\n\n")
    write(os.path.join(exports, "bad.csv"), "3,3,30,5\n3,3,x,5\n\n")
    rows, rejected = os.path.join(scratch, "rows"), os.path.join(scratch, "rejected")
    assert cli.main(["load-salary", exports, rows, rejected]) == 0
    assert bag(spark.read.parquet(rows).collect()) == bag([(1, 1, 10, 5), (2, 2, 20, 5)])
    assert "1 rejected file(s)" in capsys.readouterr().err
    report = [(os.path.basename(r["source_file"]), r["first_bad_line"], r["reason"])
              for r in spark.read.parquet(rejected).collect()]
    assert report == [("bad.csv", 2, "not_a_number")]
    q_rows, q_lines = os.path.join(scratch, "q_rows"), os.path.join(scratch, "q_lines")
    assert cli.main(["load-salary", exports, q_rows, q_lines, "--quarantine"]) == 0
    assert spark.read.parquet(q_rows).count() == 3
    assert [(r["line_no"], r["reason"]) for r in spark.read.parquet(q_lines).collect()] == [(2, "not_a_number")]

    profiles_dir = os.path.join(scratch, "profiles")
    os.makedirs(profiles_dir)
    write(os.path.join(profiles_dir, "p.csv"), "7,TRUE,3,99,0.5,12.5,Lead\n8,true,G7,1,1,1,x\n\n")
    declared = os.path.join(scratch, "schema_columns")
    spark.createDataFrame(
        [("staff_profile", i, n, t, i > 0) for i, (n, t) in enumerate(
            [("employee_id", "int"), ("active", "boolean"), ("grade", "int"), ("badge_no", "long"),
             ("fte", "float"), ("hourly_rate", "double"), ("title", "string")])],
        "schema_name string, field_no int, column_name string, avro_type string, nullable boolean",
    ).write.parquet(declared)
    p_rows, p_q = os.path.join(scratch, "p_rows"), os.path.join(scratch, "p_q")
    assert cli.main(["load-profiles", profiles_dir, declared, p_rows, p_q]) == 0
    assert [tuple(r) for r in spark.read.parquet(p_rows).collect()] == [(7, True, 3, 99, 0.5, 12.5, "Lead")]
    assert [(r["line_no"], r["column"]) for r in spark.read.parquet(p_q).collect()] == [(2, "grade")]


def test_command_line_streams_once(spark, scratch, capsys):
    from paysift import cli

    source = os.path.join(scratch, "records")
    records(spark, [(1, 1, 10), (2, 2, 70), (2, 3, 90)], partitions=1).write.parquet(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    assert cli.main(["stream-max-salary", source, out, ckpt, "--once"]) == 0
    assert capsys.readouterr().out.strip() == "MaxSalary\t10"
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up export file for the test.
    write(os.path.join(landing, "a.csv"), "1,1,10,5\n\n")
    rows, rejected = os.path.join(scratch, "rows"), os.path.join(scratch, "rejected")
    assert cli.main(["stream-salary", landing, rows, rejected, os.path.join(scratch, "ck2"), "--once"]) == 0
    from paysift.streaming.loader import loaded_rows

    assert [tuple(r) for r in loaded_rows(spark, rows).collect()] == [(1, 1, 10, 5)]


def test_command_line_load_with_avro_schema(spark, scratch):
    from paysift import cli

    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    # Made-up export files for the test; b.csv holds a line with too few fields.
    write(os.path.join(exports, "a.csv"), "1,Ann\n")
    write(os.path.join(exports, "b.csv"), "2,\n")
    schema_file = os.path.join(scratch, "person.avsc")
    write(schema_file, '{"type": "record", "name": "Person", "fields": ['
                       '{"name": "id", "type": ["long"]}, {"name": "name", "type": ["null", "string"]}]}')
    rows, rejected = os.path.join(scratch, "rows"), os.path.join(scratch, "rejected")
    assert cli.main(["load-salary", exports, rows, rejected, "--avro-schema", schema_file]) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(rows).collect()) == [(1, "Ann")]
    assert [os.path.basename(r["source_file"]) for r in spark.read.parquet(rejected).collect()] == ["b.csv"]
