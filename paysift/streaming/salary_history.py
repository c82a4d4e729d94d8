"""How the single-department maximum salary rose and fell, month by month, over a stream of salary records.

The state store holds one row per employee and month with records: the range of
departments and the highest salary. Those values only move one way, so they don't
depend on how records arrive, and each micro-batch appends what changed. An employee
counts with the highest salary so far from each month with records until the next
one, or until a second department appears. These intervals are combined by start and
end, of which there are few, and each month takes the highest that covers it. The
history is written anew after every batch, so a late record also corrects the months
before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paysift.operators.groups import require_not_null
from paysift.streaming.batches import batch_ids, read_batches, write_batch
from paysift.streaming.salary import start_update_stream

# The month of records whose time is no date: before 1970 or after the year 9999.
NO_MONTH = 999999

_STATE = T.StructType([T.StructField(name, T.IntegerType()) for name in (
    "employee_id", "month", "department_lo", "department_hi", "top")])
_HISTORY = T.StructType([T.StructField("month", T.IntegerType()), T.StructField("max_salary", T.IntegerType())])

# The same history, each month computed from all records up to it.
MAX_SALARY_BY_PREFIX_SQL = """
WITH records AS (
  SELECT *, CASE WHEN timpestamp < 0 OR timpestamp >= 253402300800 THEN 999999
                 ELSE strftime(make_timestamp(timpestamp * 1000000), '%Y%m')::INTEGER END AS batch
  FROM salary_records
), kept AS (
  SELECT batches.batch, employee_id, greatest(max(salary), 0) AS salary
  FROM (SELECT DISTINCT batch FROM records) AS batches JOIN records ON records.batch <= batches.batch
  GROUP BY batches.batch, employee_id
  HAVING min(department_id) = max(department_id)
)
SELECT batch, max(salary)::INTEGER AS max_salary FROM kept GROUP BY batch
"""


def month_of(seconds: Column) -> Column:
    """UTC month of an epoch time as year * 100 + month; :data:`NO_MONTH` outside 1970 to 9999."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    return F.when((seconds < 0) | (seconds >= 253402300800), NO_MONTH).otherwise(F.year(day) * 100 + F.month(day)).cast("int")


def start_salary_history(spark: SparkSession, records: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Follow ``records``; ``changes`` and ``history`` under ``output`` gain one folder per batch."""
    base = output.rstrip("/")
    rows = require_not_null(records.select("employee_id", "department_id", "salary", "timpestamp"),
                            "employee_id", "department_id", "salary", "timpestamp")
    state = rows.groupBy("employee_id", month_of(F.col("timpestamp")).alias("month")).agg(
        F.min("department_id").alias("department_lo"), F.max("department_id").alias("department_hi"), F.max("salary").alias("top"))

    def process(changed: DataFrame, batch_id: int) -> None:
        write_batch(spark, changed, f"{base}/changes", batch_id)
        write_batch(spark, history(read_batches(spark, f"{base}/changes", _STATE)), f"{base}/history", batch_id)

    return start_update_stream(state, process, checkpoint, trigger, state_partitions)


def history(changes: DataFrame) -> DataFrame:
    """``month, max_salary`` for each month with records after which any employee is kept."""
    months = changes.groupBy("employee_id", "month").agg(
        F.min("department_lo").alias("low"), F.max("department_hi").alias("high"), F.max("top").alias("top"))
    later = Window.partitionBy("employee_id").orderBy("month")
    so_far = later.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = months.select(
        F.col("month").alias("since"), F.coalesce(F.lead("month").over(later), F.lit(NO_MONTH + 1)).alias("until"),
        (F.min("low").over(so_far) == F.max("high").over(so_far)).alias("kept"), F.max("top").over(so_far).alias("top"),
    ).where("kept").groupBy("since", "until").agg(F.greatest(F.max("top"), F.lit(0)).alias("top"))
    calendar = F.broadcast(changes.select("month").distinct())  # no more rows than months in 8030 years
    covered = held.join(calendar, (F.col("since") <= F.col("month")) & (F.col("month") < F.col("until")))
    return covered.groupBy("month").agg(F.max("top").cast("int").alias("max_salary"))


def current_history(spark: SparkSession, output: str) -> DataFrame:
    """The history as of the last batch."""
    base = f"{output.rstrip('/')}/history"
    last = max(batch_ids(spark, base), default=0)
    return read_batches(spark, base, _HISTORY, after=last - 1).select("month", "max_salary")
