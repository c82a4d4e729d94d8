"""One current profile per employee, kept up to date as profile exports arrive.

The store is a folder with one sub-folder per update, ``version=<n>``, holding the
whole table after it (``profiles``) and the lines of that update that don't load
(``rejected``). An update reads the newest complete version and the new lines only. A
version counts once its ``profiles`` are written, so a stopped update leaves the
earlier one in force and can be repeated. Updates run one at a time. Old versions
stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.operators.lines import typed_columns
from paysift.plans.profiles import PROFILE_CHECKS_SQL, profile_line_checks
from paysift.schemas import STAFF_PROFILE
from paysift.sources import fs
from paysift.sources.parquet import parquet_write

_VERSION = "version="

# The same result in DuckDB SQL, over ``profile_lines``, from all lines at once.
CURRENT_PROFILES_SQL = (
    PROFILE_CHECKS_SQL
    + """SELECT t.employee_id, t.active, t.grade, t.badge_no, t.fte, t.hourly_rate, t.title
FROM typed t JOIN profile_lines l USING (source_file, line_no)
QUALIFY row_number() OVER (PARTITION BY t.employee_id ORDER BY l.arrived_at DESC, source_file DESC, line_no DESC) = 1"""
)


def newest_profiles(lines: DataFrame) -> DataFrame:
    """Per ``employee_id`` the ``profile`` whose ``line`` (arrival, file, number) is the latest."""
    newest = lines.groupBy("profile.employee_id").agg(F.max(F.struct("line", "profile")).alias("newest"))
    return newest.select("newest.line", "newest.profile")


def _versions(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(n[len(_VERSION):]) for n in fs.list_names(spark, store) if n.startswith(_VERSION))


def _complete_versions(spark: SparkSession, store: str) -> list[str]:
    """Folders of the versions that count, the newest last."""
    folders = [f"{store.rstrip('/')}/{_VERSION}{n}" for n in _versions(spark, store)]
    return [f for f in folders if fs.is_complete(spark, f"{f}/profiles")]


def update_current_profiles(
    spark: SparkSession, lines: DataFrame, store: str, schema: T.StructType = STAFF_PROFILE
) -> DataFrame:
    """Bring newly arrived profile lines into ``store``; returns the profiles after it.

    ``lines`` has ``source_file``, ``line_no``, ``arrived_at`` and ``value``. The
    newest line of an employee that loads replaces its profile as a whole: latest
    arrival, then greatest file name, then greatest line number. So files may come in
    any order and more than once, and the result equals one update with all of them.
    """
    complete, taken = _complete_versions(spark, store), _versions(spark, store)
    target = f"{store.rstrip('/')}/{_VERSION}{taken[-1] + 1 if taken else 0}"

    checked = profile_line_checks(lines.select("source_file", "line_no", "arrived_at", "value"), schema)
    rejected = checked.where("failure IS NOT NULL").select(
        "source_file", "line_no", "arrived_at", "value", F.col("failure.column").alias("column")
    )
    parquet_write(rejected, f"{target}/rejected", codec="snappy")

    profiles = checked.where("failure IS NULL").select(
        F.struct("arrived_at", "source_file", "line_no").alias("line"),
        F.struct(*typed_columns(F.col("fields"), schema)).alias("profile"),
    )
    if complete:
        profiles = profiles.unionByName(spark.read.parquet(f"{complete[-1]}/profiles"))
    parquet_write(newest_profiles(profiles), f"{target}/profiles", codec="snappy")
    return current_profiles(spark, store)


def current_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The profiles after the last complete update, one row per employee."""
    complete = _complete_versions(spark, store)
    if not complete:
        raise FileNotFoundError(f"no complete version in {store}")
    return spark.read.parquet(f"{complete[-1]}/profiles").select("profile.*")


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """Every line that didn't load in any complete update, once, with its failing column."""
    folders = [f"{f}/rejected" for f in _complete_versions(spark, store)]
    if not folders:
        raise FileNotFoundError(f"no complete version in {store}")
    return spark.read.parquet(*folders).dropDuplicates(["source_file", "line_no"])
