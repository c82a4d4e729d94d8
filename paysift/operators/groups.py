"""Generic projection, group-filter and maximum operators.

All are single ``select``/``groupBy().agg()`` plans built from algebraic
aggregates (min, max, count), so Spark runs them as a map-side partial
aggregation followed by one hash exchange on the key. A hot key (one employee
holding a large share of all rows) collapses to one partial row per input
partition before the shuffle; no operator here collects a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def require_not_null(df: DataFrame, *names: str) -> DataFrame:
    """Fail the job on the first row with a NULL in any of ``names``.

    The check is a filter, so it runs inside the scan's code-generated stage
    and cannot be pruned away by column pruning, unlike an unused projection.
    Spark aggregates skip NULLs silently, which would hide broken input.
    """
    if not names:
        return df
    any_null = reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names])
    message = F.concat(
        F.lit(f"NULL in a required column ({', '.join(names)}) of row: "),
        F.to_json(F.struct(*[F.col(n) for n in names])),
    )
    return df.where(F.when(any_null, F.raise_error(message)).otherwise(F.lit(True)))


def project_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by name, failing the job on a NULL in any of them."""
    return require_not_null(df.select(*names), *names)


def single_valued_groups(df: DataFrame, key: str, attr: str, *aggs: Column) -> DataFrame:
    """Keep a key only when all its rows carry one and the same ``attr``.

    Returns one row per surviving key with that value of ``attr`` and any extra
    aggregates. The test is ``min(attr) = max(attr)``: constant state per key,
    one exchange, and independent of row order or how the input is split. NULL
    values of ``attr`` are ignored; a key whose values are all NULL is dropped.
    """
    hi = f"__{attr}_hi"
    return (
        df.groupBy(key)
        .agg(F.min(attr).alias(attr), F.max(attr).alias(hi), *aggs)
        .where(F.col(attr) == F.col(hi))
        .drop(hi)
    )


def max_of(df: DataFrame, value: str) -> Column:
    """``max(value)`` that ignores NaN for floating columns (Spark orders NaN last)."""
    if _floating(df, value):
        return F.max(F.when(~F.isnan(value), F.col(value)))
    return F.max(value)


def floored(m: Column, floor) -> Column:
    """The larger of ``m`` and ``floor``; NULL stays NULL, ``floor=None`` is plain ``m``."""
    if floor is None:
        return m
    return F.when(m.isNotNull(), F.greatest(m, F.lit(floor)))


def max_by_key(df: DataFrame, key: str, value: str, floor=0, alias: str | None = None) -> DataFrame:
    """Maximum of ``value`` per ``key``, starting from ``floor``.

    A key whose values are all below the floor gets the floor. NaN and NULL
    never count; a key with no counted value gets the floor as well.
    """
    m = max_of(df, value)
    top = F.greatest(m, F.lit(floor)) if floor is not None else m
    return df.groupBy(key).agg(top.alias(alias or value))


def global_max(df: DataFrame, value: str, label: str = "MaxSalary", floor=0, alias: str = "max_salary") -> DataFrame:
    """The maximum of ``value`` over the table with a constant label.

    Starts from ``floor``. An empty input gives no row at all rather than a
    floor or NULL row: the NULL aggregate is filtered before the floor applies.
    Spark plans a partial max per partition and a single-row final step.
    """
    return (
        df.agg(max_of(df, value).alias("__m"))
        .where(F.col("__m").isNotNull())
        .select(F.lit(label).alias("label"), floored(F.col("__m"), floor).alias(alias))
    )
