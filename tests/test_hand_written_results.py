"""Jobs on small tables whose results are written out by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paysift import jobs
from paysift.plans import runs
from tests.helpers import lines_df, records

ROWS = [(1, 1, 10), (1, 1, 30), (2, 2, 50), (2, 3, 40), (3, 2, -5)]


def stored(df, folder):
    df.write.parquet(f"{folder}/salary_records.parquet")
    return folder


def test_building_blocks_of_the_salary_query(spark, scratch):
    tables = stored(records(spark, ROWS), scratch)

    def rows(job):
        return sorted(tuple(r) for r in job(spark, tables).collect())

    assert rows(jobs.project_columns) == sorted(ROWS)
    assert rows(jobs.single_valued_groups) == [(1, 1), (3, 2)]
    assert rows(jobs.max_by_key) == [(1, 30), (2, 50), (3, 0)]
    assert rows(jobs.global_max) == [("MaxSalary", 50)]
    assert rows(jobs.multi_department_employees) == [(2, 2, 2)]


@pytest.mark.parametrize("job, column", [
    (jobs.project_columns, "department_id"),
    (jobs.single_valued_groups, "department_id"),
    (jobs.max_by_key, "salary"),
    (jobs.global_max, "salary"),
    (jobs.multi_department_employees, "department_id"),
])
def test_a_null_in_a_needed_column_fails_the_job(spark, scratch, job, column):
    value = F.when(F.col("employee_id") != 3, F.col(column))
    tables = stored(records(spark, ROWS).withColumn(column, value), scratch)
    with pytest.raises(PySparkException):
        job(spark, tables).collect()


def test_salary_query_from_exports_leaves_out_a_rejected_file(spark, scratch):
    # The second export is made up with a broken line, so its higher salary doesn't count.
    lines = lines_df(spark, ["1,1,10,5", "2,1,70,5", "2,2,70,5", ""], "a.csv").union(
        lines_df(spark, ["3,3,90,5", "3;3;90;5"], "b.csv")
    )
    result, loaded = runs.run_max_salary_from_csv(spark, lines, scratch)
    assert [tuple(r) for r in result.collect()] == [("MaxSalary", 10)]
    assert [(r["source_file"], r["first_bad_line"]) for r in loaded.rejected.collect()] == [("b.csv", 2)]
