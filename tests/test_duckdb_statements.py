"""Every query with a DuckDB statement of its result matches it on the shared tables.

Each query runs as a job over a tables folder and is compared, as a multiset
of rows with the same column names, with the DuckDB statement of the same
result. The ``odd`` folder carries NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from paysift import jobs
from paysift.plans import loader, payroll_profiles, profiles, runs, salary, salary_periods, schema_check
from paysift.sources import parquet
from tests.helpers import bag, duckdb_rows

CASES = {
    "max_salary": (jobs.max_salary, salary.MAX_SALARY_SQL),
    "max_salary_by_employee": (jobs.max_salary_by_employee, salary.MAX_SALARY_BY_EMPLOYEE_SQL),
    "max_salary_by_department": (jobs.max_salary_by_department, salary.MAX_SALARY_BY_DEPARTMENT_SQL),
    "multi_department_employees": (jobs.multi_department_employees, salary.MULTI_DEPARTMENT_EMPLOYEES_SQL),
    "max_salary_by_year": (jobs.max_salary_by_year, salary.MAX_SALARY_BY_YEAR_SQL),
    "max_salary_summary": (jobs.max_salary_summary, salary.MAX_SALARY_SUMMARY_SQL),
    "project_columns": (jobs.project_columns, salary.SALARY_COLUMNS_SQL),
    "single_valued_groups": (jobs.single_valued_groups, salary.SINGLE_DEPARTMENT_SQL),
    "max_by_key": (jobs.max_by_key, salary.MAX_SALARY_PER_EMPLOYEE_SQL),
    "global_max": (jobs.global_max, salary.OVERALL_MAX_SALARY_SQL),
    "parquet_scan": (jobs.parquet_scan, parquet.EMPLOYEE_SALARY_ROWS_SQL),
    "parquet_write": (jobs.parquet_write, parquet.EMPLOYEE_SALARY_ROWS_SQL),
    "text_kv_write": (jobs.text_kv_write, salary.PER_EMPLOYEE_TEXT_LINES_SQL),
    "csv_scan": (jobs.csv_scan, loader.SALARY_LINE_FIELDS_SQL),
    "check_field_count": (jobs.check_field_count, loader.SALARY_FIELD_COUNTS_SQL),
    "validate_salary_lines": (jobs.validate_salary_lines, loader.INVALID_SALARY_LINES_SQL),
    "rejected_salary_files": (jobs.rejected_salary_files, loader.REJECTED_SALARY_FILES_SQL),
    "salary_load_summary": (jobs.salary_load_summary, loader.SALARY_LOAD_SUMMARY_SQL),
    "profile_load_summary": (jobs.profile_load_summary, profiles.PROFILE_LOAD_SUMMARY_SQL),
    "csv_to_parquet": (jobs.csv_to_parquet, loader.LOADED_SALARY_ROWS_SQL),
    "csv_to_parquet_quarantine": (jobs.csv_to_parquet_quarantine, loader.VALID_SALARY_ROWS_SQL),
    "max_salary_from_csv": (jobs.max_salary_from_csv, runs.MAX_SALARY_FROM_LINES_SQL),
    "empty_to_null": (jobs.empty_to_null, profiles.PROFILE_FIELDS_EMPTY_AS_NULL_SQL),
    "cast_to_schema": (jobs.cast_to_schema, profiles.PROFILES_CAST_TO_SCHEMA_SQL),
    "validate_profile_lines": (jobs.validate_profile_lines, profiles.INVALID_PROFILE_LINES_SQL),
    "load_staff_profiles": (jobs.load_staff_profiles, profiles.LOADED_PROFILES_SQL),
    "resolve_declared_schema": (jobs.resolve_declared_schema, schema_check.RESOLVED_DECLARED_SCHEMAS_SQL),
    "check_input_schema": (jobs.check_input_schema, schema_check.STORED_VS_DECLARED_SALARY_SCHEMA_SQL),
    "max_rate_by_grade": (jobs.max_rate_by_grade, profiles.MAX_RATE_BY_GRADE_SQL),
    "salary_history": (jobs.salary_history, salary_periods.SALARY_PERIODS_SQL),
    "department_payroll_by_month": (
        jobs.department_payroll_by_month, salary_periods.DEPARTMENT_PAYROLL_BY_MONTH_SQL),
    "payroll_profile_audit": (jobs.payroll_profile_audit, payroll_profiles.PAYROLL_PROFILE_AUDIT_SQL),
    "salary_quartiles_by_grade": (
        jobs.salary_quartiles_by_grade, payroll_profiles.SALARY_QUARTILES_BY_GRADE_SQL),
    "single_grade_employees": (jobs.single_grade_employees, profiles.SINGLE_GRADE_EMPLOYEES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    got = df.collect()
    columns, want = duckdb_rows(tables_dir, sql)
    assert df.columns == columns
    assert bag(got) == bag(want)
