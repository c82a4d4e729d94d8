"""Path-level runs of the salary query, with restartable intermediate tables.

:func:`run_max_salary` is the query as a batch job: input Parquet, a folder for
the per-employee table, and a text output. :func:`run_max_salary_from_csv`
adds the strict CSV load in front of it.

The per-employee table is written under the temporary folder as one attempt
directory per build, next to a small manifest naming the input it was built
from. A later run over the same input reuses the newest complete attempt
(Spark's ``_SUCCESS`` marker and the manifest both present) and builds a new
attempt when none is complete, so a run stopped halfway never feeds a
partial table into the final step. Earlier attempts are left in place; the
library never deletes folders it did not create in the same run.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.plans.loader import SALARY_LINE_CHECKS_SQL, LoadResult, csv_to_parquet
from paysift.plans.salary import LABEL, max_salary_by_employee
from paysift.operators.groups import global_max
from paysift.schemas import MAX_SALARY_BY_EMPLOYEE, SALARY_QUERY_COLUMNS, require_columns
from paysift.sources import fs
from paysift.sources.parquet import parquet_scan
from paysift.sources.text import text_kv_write

# The same result in DuckDB SQL, over ``salary_lines``: the strict load followed by the
# salary query.
MAX_SALARY_FROM_LINES_SQL = (
    SALARY_LINE_CHECKS_SQL
    + """, loaded AS (
  SELECT CAST(fields[1] AS INTEGER) AS employee_id, CAST(fields[2] AS INTEGER) AS department_id,
         CAST(fields[3] AS INTEGER) AS salary
  FROM judged
  WHERE reason IS NULL AND source_file NOT IN (SELECT source_file FROM judged WHERE reason IS NOT NULL)
), by_employee AS (
  SELECT greatest(max(salary), 0) AS salary FROM loaded
  GROUP BY employee_id HAVING min(department_id) = max(department_id)
)
SELECT 'MaxSalary' AS label, max(salary) AS max_salary FROM by_employee HAVING count(*) > 0
"""
)

_MANIFEST = "_INPUT.json"
_ATTEMPT = "attempt-"


def input_signature(es: DataFrame, input_path: str) -> str:
    """A digest of the schema and of the name, size and modification time of each input file.

    Only the list of files is read, none of their rows. The files' own digests are
    summed in Spark, so the result doesn't depend on their order.
    """
    files = es.sparkSession.read.format("binaryFile").load(input_path)
    file = F.struct("path", "length", "modificationTime")
    sums = files.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64(file, F.lit(k)).cast("decimal(20,0)")) for k in range(2)])
    return hashlib.sha256("|".join([es.schema.json(), *map(str, sums.first())]).encode()).hexdigest()


def _complete_attempt(spark: SparkSession, tmp: str, signature: str) -> str | None:
    for name in reversed(fs.list_names(spark, tmp)):
        if not name.startswith(_ATTEMPT):
            continue
        path = f"{tmp.rstrip('/')}/{name}"
        manifest = fs.read_small_text(spark, f"{path}/{_MANIFEST}")
        if fs.is_complete(spark, path) and manifest and json.loads(manifest).get("input") == signature:
            return path
    return None


def build_per_employee(spark: SparkSession, es: DataFrame, input_path: str, tmp: str) -> str:
    """Return the path of a complete per-employee table for ``es`` under ``tmp``.

    ``es`` holds the rows of the files in ``input_path``. Reuses a complete attempt
    built from the same files, else writes a new one.
    """
    signature = input_signature(es, input_path)
    found = _complete_attempt(spark, tmp, signature)
    if found:
        return found
    path = f"{tmp.rstrip('/')}/{_ATTEMPT}{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    max_salary_by_employee(es).write.mode("errorifexists").parquet(path)
    fs.write_small_text(spark, f"{path}/{_MANIFEST}", json.dumps({"input": signature}))
    return path


def run_max_salary(spark: SparkSession, input_path: str, tmp: str | None, output: str, sep: str = "\t") -> DataFrame:
    """Run the salary query from Parquet to a one-line text result.

    1. Refuse an existing ``output`` before any work.
    2. Check the input's stored schema (employee_id, department_id and salary
       must exist as int) before reading rows.
    3. Write (or reuse) the per-employee table under ``tmp`` as Parquet; with
       ``tmp=None`` the whole query runs as one plan without it.
    4. Write ``MaxSalary<sep><value>`` to ``output``; no line when no employee
       is kept.

    Any failing stage raises. Returns the result read from the per-employee
    table as a ``(label, max_salary)`` DataFrame.
    """
    if fs.exists(spark, output):
        raise FileExistsError(f"output path already exists: {output}")
    es = parquet_scan(spark, input_path, SALARY_QUERY_COLUMNS)
    if tmp is None:
        per_employee = max_salary_by_employee(es)
    else:
        per_employee = spark.read.parquet(build_per_employee(spark, es, input_path, tmp))
        require_columns(
            per_employee.schema,
            {f.name: f.dataType for f in MAX_SALARY_BY_EMPLOYEE.fields},
            "per-employee table",
        )
    result = global_max(per_employee, "salary", label=LABEL, floor=0, alias="max_salary")
    text_kv_write(result, output, "label", "max_salary", sep)
    return result


def run_max_salary_from_csv(
    spark: SparkSession, lines: DataFrame, work: str, sep: str = "\t"
) -> tuple[DataFrame, LoadResult]:
    """End to end: strict CSV load to Parquet, then the salary query.

    Under ``work``: ``employee_salary`` (loaded rows, Snappy Parquet),
    ``rejected_files`` (report of rejected files), ``max_salary_by_employee``
    (per-employee table attempts) and ``max_salary`` (the text result).
    """
    base = work.rstrip("/")
    loaded = csv_to_parquet(spark, lines, f"{base}/employee_salary", f"{base}/rejected_files")
    result = run_max_salary(spark, loaded.rows_path, f"{base}/max_salary_by_employee", f"{base}/max_salary", sep)
    return result, loaded
