"""Jobs over a folder of payroll tables.

Each job takes a Spark session and a folder holding the payroll tables as
Parquet (``salary_records.parquet``, ``salary_lines.parquet``,
``profile_lines.parquet``, ``staff_profiles.parquet``,
``schema_columns.parquet``), runs one query over the whole tables and returns
its result as a DataFrame. Jobs that write files (loads, sinks, the path-level
salary run) write under a fresh folder inside the session's checkpoint
directory and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import groups, lines as line_ops
from paysift.plans import loader, payroll_profiles, profiles, runs, salary, salary_periods, schema_check
from paysift.schemas import EMPLOYEE_SALARY, SALARY_QUERY_COLUMNS, STAFF_PROFILE, declared_schema
from paysift.sources import fs
from paysift.sources import lines as line_sources
from paysift.sources.parquet import parquet_scan as scan_parquet, parquet_write as write_parquet
from paysift.sources.text import text_kv_write as write_text_kv

SALARY_RECORDS = "salary_records"
SALARY_LINES = "salary_lines"
PROFILE_LINES = "profile_lines"
STAFF_PROFILES = "staff_profiles"
SCHEMA_COLUMNS = "schema_columns"


def table_path(tables: str, name: str) -> str:
    """Path of a named table inside a tables folder."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a named table from a tables folder."""
    return spark.read.parquet(table_path(tables, name))


def salary_records(spark: SparkSession, tables: str) -> DataFrame:
    """The EmployeeSalary table, its stored schema checked before any row is read."""
    return scan_parquet(spark, table_path(tables, SALARY_RECORDS), SALARY_QUERY_COLUMNS)


# --- the salary query and its variants ---------------------------------------

def max_salary_by_employee(spark: SparkSession, tables: str) -> DataFrame:
    """Write the per-employee table as Parquet to a new path and read it back."""
    out = fs.new_work_path(spark, "max_salary_by_employee")
    salary.max_salary_by_employee(salary_records(spark, tables)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def max_salary(spark: SparkSession, tables: str, sep: str = "\t") -> DataFrame:
    """The flagship as a path-level run: per-employee table, then one text line."""
    work = fs.new_work_path(spark, "max_salary")
    return runs.run_max_salary(
        spark, table_path(tables, SALARY_RECORDS), f"{work}/tmp", f"{work}/out", sep
    )


def max_salary_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Per department: the highest single-department salary and how many kept employees it has."""
    return salary.max_salary_by_department(salary_records(spark, tables))


def multi_department_employees(spark: SparkSession, tables: str) -> DataFrame:
    """The employees the salary query drops, with their department and row counts."""
    return salary.multi_department_employees(salary_records(spark, tables))


def max_salary_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """The salary query per UTC calendar year; timestamps outside 1970-9999 are ignored."""
    return salary.max_salary_by_year(salary_records(spark, tables))


def max_salary_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row audit: rows, employees, kept employees, maxima with and without the filter."""
    return salary.max_salary_summary(salary_records(spark, tables))


def salary_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per employee, which department and salary applied from when until when."""
    return salary_periods.salary_periods(salary_records(spark, tables))


def department_payroll_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Headcount and payroll of each department after each month that changes them."""
    return salary_periods.department_payroll_by_month(salary_records(spark, tables))


# --- generic operators applied to the salary table ---------------------------

def project_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The salary query's three columns, every row, failing on a NULL in any of them."""
    return groups.project_columns(salary_records(spark, tables), "employee_id", "department_id", "salary")


def single_valued_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Employees whose rows all carry one department, with that department."""
    es = groups.require_not_null(salary_records(spark, tables), "employee_id", "department_id")
    return groups.single_valued_groups(es, "employee_id", "department_id")


def max_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Highest salary per employee over all departments, floored at 0."""
    es = groups.require_not_null(salary_records(spark, tables), "employee_id", "salary")
    return groups.max_by_key(es, "employee_id", "salary", floor=0)


def global_max(spark: SparkSession, tables: str) -> DataFrame:
    """Highest salary over the whole table, floored at 0, labelled MaxSalary; no row when empty."""
    es = groups.require_not_null(salary_records(spark, tables), "salary")
    return groups.global_max(es, "salary", label=salary.LABEL, floor=0, alias="max_salary")


# --- sources and sinks -------------------------------------------------------

def parquet_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The salary table as stored, after checking its schema holds the query columns as int."""
    return salary_records(spark, tables)


def parquet_write(spark: SparkSession, tables: str, codec: str = "snappy", dictionary: bool = True) -> DataFrame:
    """Write the salary table with the given codec and dictionary setting, read it back."""
    out = fs.new_work_path(spark, "employee_salary")
    write_parquet(salary_records(spark, tables), out, codec=codec, dictionary=dictionary)
    return spark.read.parquet(out)


def text_kv_write(spark: SparkSession, tables: str, sep: str = "\t") -> DataFrame:
    """Write the per-employee table as key/value text lines, read them back."""
    out = fs.new_work_path(spark, "max_salary_by_employee_text")
    write_text_kv(salary.max_salary_by_employee(salary_records(spark, tables)), out, "employee_id", "salary", sep)
    return spark.read.text(out)


def csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-empty salary export line split into its text fields."""
    return line_sources.csv_scan(table(spark, tables, SALARY_LINES))


# --- line checks and conversions --------------------------------------------

def check_field_count(spark: SparkSession, tables: str) -> DataFrame:
    """Field count of every non-empty salary export line and whether it is four."""
    return line_ops.check_field_count(table(spark, tables, SALARY_LINES), len(EMPLOYEE_SALARY.fields))


def empty_to_null(spark: SparkSession, tables: str) -> DataFrame:
    """Seven-field profile export lines with zero-length fields as NULL."""
    return line_ops.empty_to_null(table(spark, tables, PROFILE_LINES), len(STAFF_PROFILE.fields))


def cast_to_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Profile export lines converted to the staff_profile types, failures marked per line."""
    return line_ops.cast_to_schema(table(spark, tables, PROFILE_LINES), STAFF_PROFILE)


def validate_salary_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every salary export line the loader would reject, with reason and field."""
    return loader.validate_salary_lines(table(spark, tables, SALARY_LINES))


def validate_profile_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every profile export line that does not load, with its first failing column."""
    return profiles.validate_profile_lines(table(spark, tables, PROFILE_LINES))


def profile_load_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row audit of loading the staff-profile export lines."""
    return profiles.profile_load_summary(table(spark, tables, PROFILE_LINES))


def rejected_salary_files(spark: SparkSession, tables: str) -> DataFrame:
    """Per salary export file the strict loader rejects: line counts, first bad line, reason."""
    return loader.rejected_files(table(spark, tables, SALARY_LINES))


def salary_load_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row audit of loading the salary export lines."""
    return loader.load_summary(table(spark, tables, SALARY_LINES))


# --- loads -------------------------------------------------------------------

def csv_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Strict load of the salary export lines; returns the loaded rows."""
    work = fs.new_work_path(spark, "csv_to_parquet")
    result = loader.csv_to_parquet(
        spark, table(spark, tables, SALARY_LINES), f"{work}/employee_salary", f"{work}/rejected_files"
    )
    return result.rows


def csv_to_parquet_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Lenient load of the salary export lines; returns the loaded rows."""
    work = fs.new_work_path(spark, "csv_to_parquet_quarantine")
    result = loader.csv_to_parquet_quarantine(
        spark, table(spark, tables, SALARY_LINES), f"{work}/employee_salary", f"{work}/quarantine"
    )
    return result.rows


def load_staff_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Load the profile export lines under the declared staff_profile schema."""
    schema = declared_schema(table(spark, tables, SCHEMA_COLUMNS), "staff_profile")
    work = fs.new_work_path(spark, "load_staff_profiles")
    rows, _ = profiles.load_staff_profiles(
        spark, table(spark, tables, PROFILE_LINES), schema, f"{work}/staff_profiles", f"{work}/quarantine"
    )
    return rows


def max_salary_from_csv(spark: SparkSession, tables: str, sep: str = "\t") -> DataFrame:
    """End to end: load the salary exports strictly, then run the salary query."""
    work = fs.new_work_path(spark, "max_salary_from_csv")
    result, _ = runs.run_max_salary_from_csv(spark, table(spark, tables, SALARY_LINES), work, sep)
    return result


# --- schemas -----------------------------------------------------------------

def resolve_declared_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Declared record schemas as Spark types, with whether each schema can be loaded."""
    return schema_check.resolve_declared_schema(table(spark, tables, SCHEMA_COLUMNS))


def check_input_schema(spark: SparkSession, tables: str) -> DataFrame:
    """The stored salary table's column types against the declared employee_salary schema."""
    stored = spark.read.parquet(table_path(tables, SALARY_RECORDS))
    return schema_check.check_input_schema(spark, stored, table(spark, tables, SCHEMA_COLUMNS))


# --- staff profiles ----------------------------------------------------------

def max_rate_by_grade(spark: SparkSession, tables: str) -> DataFrame:
    """Highest hourly rate per pay grade, floored at 0, NULL and NaN rates ignored."""
    return profiles.max_rate_by_grade(table(spark, tables, STAFF_PROFILES))


def single_grade_employees(spark: SparkSession, tables: str) -> DataFrame:
    """Employees whose profile snapshots with a grade all show one grade."""
    return profiles.single_grade_employees(table(spark, tables, STAFF_PROFILES))


# --- salary records and staff profiles together ------------------------------

def payroll_profile_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Employees paid without a profile or while inactive, and active ones never paid."""
    return payroll_profiles.payroll_profile_audit(
        salary_records(spark, tables), table(spark, tables, STAFF_PROFILES)
    )


def salary_quartiles_by_grade(spark: SparkSession, tables: str) -> DataFrame:
    """The exact quartiles of employees' highest salaries in each pay grade."""
    return payroll_profiles.salary_quartiles_by_grade(
        salary_records(spark, tables), table(spark, tables, STAFF_PROFILES)
    )
