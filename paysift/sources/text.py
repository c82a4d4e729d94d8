"""Key/value text sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.groups import require_not_null


def key_value_lines(df: DataFrame, key: str, value: str, sep: str = "\t") -> DataFrame:
    """One text line per row: the key, ``sep``, the value, in decimal without padding."""
    return require_not_null(df, key, value).select(
        F.concat(F.col(key).cast("string"), F.lit(sep), F.col(value).cast("string")).alias("value")
    )


def text_kv_write(df: DataFrame, path: str, key: str, value: str, sep: str = "\t") -> None:
    """Write ``key<sep>value`` lines as text files; an existing ``path`` is refused."""
    key_value_lines(df, key, value, sep).write.mode("errorifexists").text(path)
