"""Check of a staged lines table against the export files it was loaded from.

A stage that once numbered lines differently, or an export changed since, would
make every later report point at the wrong line. This finds each such line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAME, DIFFERENT, FILE_ONLY, TABLE_ONLY = "same", "different", "file_only", "table_only"


def compare_lines(found: DataFrame, staged: DataFrame) -> DataFrame:
    """Each line of the files (``found``), of the table (``staged``) or of both, with a ``status``.

    Both have ``source_file``, ``line_no`` and ``value``. The result's ``value``
    is the text in the file, NULL where the file lacks the line. Texts are
    compared exactly. One join on file and line number, so a large file is spread
    over all tasks.
    """
    keys = ["source_file", "line_no"]
    files = found.select(*keys, "value", F.lit(True).alias("in_file"))
    table = staged.select(*keys, F.col("value").alias("staged"), F.lit(True).alias("in_table"))
    status = (
        F.when(F.col("in_table").isNull(), FILE_ONLY).when(F.col("in_file").isNull(), TABLE_ONLY)
        .when(F.col("value").eqNullSafe(F.col("staged")), SAME).otherwise(DIFFERENT)
    )
    return files.join(table, keys, "full").select(*keys, "value", status.alias("status"))
