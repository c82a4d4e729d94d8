"""The salary query kept current while salary records stream in.

Per-employee state is Spark's own streaming aggregation: ``min`` and ``max``
of the department and ``max`` of the salary per employee, held in the state
store (fault tolerant through the checkpoint folder, partitioned by employee,
constant size per employee, combined map-side so a hot employee is one row
per partition before the shuffle). Those three values only ever move one
way, so the state after any prefix of the stream equals the batch aggregate
of that prefix, whatever the batch sizes or row order. An employee is kept
while ``min = max``; once a second department appears it is gone for good.

Each micro-batch (update mode) hands over the new state of every employee
that changed, which is appended to a changelog. A change with
``kept = false`` is the removal of that employee.

Every :data:`COMPACT_EVERY` batches the folded state is written as a
snapshot, so reading the current state folds the latest snapshot and the
batches after it, never the whole history.

* :func:`start_max_salary_by_employee` keeps the changelog and snapshots;
  :func:`current_max_salary_by_employee` folds them into the per-employee table.
* :func:`start_max_salary` also writes the flagship result after every batch,
  the maximum over the folded state. It falls when the top employee is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paysift.operators.groups import require_not_null
from paysift.plans.salary import LABEL
from paysift.schemas import EMPLOYEE_SALARY, SALARY_QUERY_COLUMNS, require_columns
from paysift.streaming.batches import batch_ids, read_batches, write_batch
from paysift.streaming.loader import MAX_FILE_AGE, nullable

# Write a snapshot of the folded per-employee state after every this many batches.
COMPACT_EVERY = 50

CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("department_lo", T.IntegerType()),
        T.StructField("department_hi", T.IntegerType()),
        T.StructField("top", T.IntegerType()),
        T.StructField("kept", T.BooleanType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("max_salary", T.IntegerType()),
    ]
)


def salary_record_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of EmployeeSalary rows from Parquet files landing under ``source`` or its subfolders."""
    reader = (
        spark.readStream.schema(nullable(EMPLOYEE_SALARY))
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def employee_state(records: DataFrame) -> DataFrame:
    """Streaming per-employee aggregate: department range and highest salary.

    A NULL employee, department or salary fails the stream.
    """
    require_columns(records.schema, SALARY_QUERY_COLUMNS)
    rows = require_not_null(records.select("employee_id", "department_id", "salary"),
                            "employee_id", "department_id", "salary")
    return rows.groupBy("employee_id").agg(
        F.min("department_id").alias("department_lo"),
        F.max("department_id").alias("department_hi"),
        F.max("salary").alias("top"),
    )


def start_update_stream(stream: DataFrame, process, checkpoint: str, trigger: dict | None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Start a stream; ``state_partitions`` sets its number of state partitions.

    Spark fixes that number (``spark.sql.shuffle.partitions`` as the stream
    first starts) in the checkpoint; the session setting is changed only
    while the stream starts and restored afterwards.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if not state_partitions:
        return writer.start()
    conf = stream.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def _changelog_rows(state: DataFrame) -> DataFrame:
    return state.select(*STATE_COLUMNS, (F.col("department_lo") == F.col("department_hi")).alias("kept"))


STATE_COLUMNS = ["employee_id", "department_lo", "department_hi", "top"]


def _folders(output: str) -> tuple[str, str]:
    base = output.rstrip("/")
    return f"{base}/changes", f"{base}/snapshots"


def read_state(spark: SparkSession, output: str) -> DataFrame:
    """Current per-employee state: the latest snapshot folded with the batches after it."""
    changes, snapshots = _folders(output)
    upto = max(batch_ids(spark, snapshots), default=-1)
    log = read_batches(spark, changes, CHANGELOG_SCHEMA, after=upto)
    if upto >= 0:
        log = log.unionByName(read_batches(spark, snapshots, CHANGELOG_SCHEMA, after=upto - 1))
    return fold_changelog(log)


def _record_changes(spark: SparkSession, changed: DataFrame, batch_id: int, output: str,
                    compact_every: int) -> None:
    """Append the batch's changes; every ``compact_every`` batches also snapshot the state."""
    changes, snapshots = _folders(output)
    write_batch(spark, _changelog_rows(changed), changes, batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        write_batch(spark, _changelog_rows(read_state(spark, output)), snapshots, batch_id)


def start_max_salary_by_employee(spark: SparkSession, records: DataFrame, output: str, checkpoint: str,
                                 trigger: dict | None = None, compact_every: int = COMPACT_EVERY,
                                 state_partitions: int | None = None) -> StreamingQuery:
    """Keep the per-employee table current under ``output`` (changes and snapshots)."""

    def process(changed: DataFrame, batch_id: int) -> None:
        _record_changes(spark, changed, batch_id, output, compact_every)

    return start_update_stream(employee_state(records), process, checkpoint, trigger, state_partitions)


def fold_changelog(log: DataFrame) -> DataFrame:
    """Latest per-employee state from changelog rows.

    Every row holds an employee's whole state at that batch, and states only
    move one way, so min/max over all rows is the latest state; replayed
    batches fold to the same result.
    """
    return log.groupBy("employee_id").agg(
        F.min("department_lo").alias("department_lo"),
        F.max("department_hi").alias("department_hi"),
        F.max("top").alias("top"),
    )


def per_employee_rows(state: DataFrame) -> DataFrame:
    """``(employee_id, salary)`` rows of kept employees from per-employee state."""
    kept = state.where(F.col("department_lo") == F.col("department_hi"))
    top = F.col("top")
    return kept.select(
        F.when(top > 0, F.col("employee_id")).otherwise(F.lit(0)).cast("int").alias("employee_id"),
        F.greatest(top, F.lit(0)).cast("int").alias("salary"),
    )


def current_max_salary_by_employee(spark: SparkSession, output: str) -> DataFrame:
    """The per-employee table as of the last committed batch."""
    return per_employee_rows(read_state(spark, output))


def removals(spark: SparkSession, output: str) -> DataFrame:
    """Every change that removed an employee (a second department appeared)."""
    changes, _ = _folders(output)
    return read_batches(spark, changes, CHANGELOG_SCHEMA).where(~F.col("kept"))


def start_max_salary(spark: SparkSession, records: DataFrame, output: str, checkpoint: str,
                     trigger: dict | None = None, compact_every: int = COMPACT_EVERY,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Write the flagship result over all records seen so far after every batch.

    Under ``output``: ``changes`` and ``snapshots`` (the per-employee state) and
    ``result`` (one row per batch, or none while no employee is kept).
    """

    def process(changed: DataFrame, batch_id: int) -> None:
        _record_changes(spark, changed, batch_id, output, compact_every)
        best = per_employee_rows(read_state(spark, output)).agg(F.max("salary").alias("max_salary"))
        write_batch(
            spark, best.where(F.col("max_salary").isNotNull()).select(F.lit(LABEL).alias("label"), "max_salary"),
            f"{output.rstrip('/')}/result", batch_id,
        )

    return start_update_stream(employee_state(records), process, checkpoint, trigger, state_partitions)


def result_history(spark: SparkSession, output: str) -> DataFrame:
    """The flagship result after each batch: ``label, max_salary, batch_id``."""
    return read_batches(spark, f"{output.rstrip('/')}/result", RESULT_SCHEMA)


def current_max_salary(spark: SparkSession, output: str) -> DataFrame:
    """The flagship as of the last batch; no row when no employee is kept."""
    results = f"{output.rstrip('/')}/result"
    last = max(batch_ids(spark, results), default=0)
    return read_batches(spark, results, RESULT_SCHEMA, after=last - 1).select("label", "max_salary")
