"""Input files that were replaced, lack a column, lie in subfolders or carry old times."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from paysift.functions.csv_dialect import FLOATING_TEXT
from paysift.plans import profiles, runs
from paysift.sources.lines import read_text_lines
from paysift.sources.parquet import parquet_scan
from paysift.streaming.loader import export_file_stream

SALARY = "employee_id int, department_id int, salary int"


def _write_file(spark, rows, path):
    """One Parquet file with a chosen name."""
    spark.createDataFrame(rows, SALARY).coalesce(1).write.mode("overwrite").parquet(path + "-part")
    part = next(n for n in os.listdir(path + "-part") if n.startswith("part-"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    shutil.copyfile(os.path.join(path + "-part", part), path)


def test_replaced_input_gives_a_new_result(spark, scratch):
    file, tmp = os.path.join(scratch, "es", "salaries.parquet"), os.path.join(scratch, "tmp")
    for k, (salary, attempts) in enumerate([(10, 1), (10, 1), (999, 2)]):
        if k != 1:
            _write_file(spark, [(1, 1, salary)], file)
        result = runs.run_max_salary(spark, os.path.dirname(file), tmp, os.path.join(scratch, f"out{k}"))
        assert [tuple(r) for r in result.collect()] == [("MaxSalary", salary)]
        assert len(os.listdir(tmp)) == attempts


def test_a_file_without_a_required_column_fails_the_read(spark, scratch):
    table = os.path.join(scratch, "table")
    rows = spark.createDataFrame([(1, 1, 10)], SALARY)
    rows.write.parquet(table)
    rows.drop("salary").write.mode("append").parquet(table)
    with pytest.raises(Exception, match="NULL in a required column|salary is missing"):
        parquet_scan(spark, table).collect()


def test_old_and_nested_export_files_load(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "2024", "01"))
    for name, line in (("new.csv", "1,1,1,1"), ("2024/01/old.csv", "2,2,2,2")):
        with open(os.path.join(landing, name), "w") as out:
            out.write(line + "\n")
    assert {r["value"] for r in read_text_lines(spark, landing).collect()} == {"1,1,1,1", "2,2,2,2"}

    def load():
        query = (
            export_file_stream(spark, landing).select("value").writeStream.format("parquet")
            .option("checkpointLocation", os.path.join(scratch, "progress")).trigger(availableNow=True)
            .start(os.path.join(scratch, "loaded"))
        )
        query.awaitTermination()

    load()
    late = os.path.join(landing, "late.csv")
    with open(late, "w") as out:
        out.write("3,3,3,3\n")
    os.utime(late, (0, 0))
    load()
    loaded = {r["value"] for r in spark.read.parquet(os.path.join(scratch, "loaded")).collect()}
    assert loaded == {"1,1,1,1", "2,2,2,2", "3,3,3,3"}


def test_a_long_run_of_digits_is_judged_quickly(spark):
    values = spark.createDataFrame([("1" * 100_000 + "x",), ("1" * 50 + ".5",), ("1.",)], "value string")
    assert [r[0] for r in values.select(F.col("value").rlike(FLOATING_TEXT)).collect()] == [False, True, True]


PROFILE = "employee_id int, grade int, hourly_rate double"


def test_highest_rates_and_single_grades(spark):
    rows = [(1, 3, 20.0), (2, 3, float("nan")), (3, 3, 25.5), (4, 5, -4.0), (5, 7, None), (6, 7, 1.5),
            (7, 8, 2.0), (7, 9, 3.0), (8, None, 9.0), (8, 4, 9.0)]
    table = spark.createDataFrame(rows, PROFILE)
    rates = {r["grade"]: r[1] for r in profiles.max_rate_by_grade(table).where("grade is not null").collect()}
    assert (rates[3], rates[5], rates[7]) == (25.5, 0.0, 1.5)
    assert 7 not in {r["employee_id"] for r in profiles.single_grade_employees(table).collect()}
