"""Column expressions for the CSV dialect of payroll exports.

Payroll exports are plain comma-separated text lines: no header, no quoting,
no escaping and no trimming. A line is split at every comma and trailing empty
fields are dropped, so ``1,2,3,4,,`` has four fields, ``1,,3,4`` keeps its empty
second field and a line of only commas has no fields at all. Fields bind to the
declared schema by position and convert with the rules of the JVM's own number
parsers, which the exporting systems follow:

* integers: an optional sign and ASCII digits, within range (``+007`` is 7;
  `` 7``, ``7.0`` and ``2147483648`` for an int are not numbers);
* floating point: a decimal or hexadecimal floating literal with an optional
  ``f``/``F``/``d``/``D`` suffix, or ``NaN``/``Infinity`` in exact case, with an
  optional sign and surrounding blanks (``inf`` and ``nan`` are not numbers);
* booleans: ``true`` in any letter case is true, any other text is false;
* strings: kept exactly, quotes and spaces included.

A zero-length field is NULL for every type. Everything here is a built-in
Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer field: optional sign, one or more ASCII digits, nothing else.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# A floating-point field: the JVM floating literal grammar (decimal or
# hexadecimal with a binary exponent, optional type suffix, or NaN/Infinity),
# optionally signed and surrounded by characters up to U+0020, which the
# parser trims.
_BLANKS = r"[\x00-\x20]*"
_DECIMAL = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEXADECIMAL = r"0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
FLOATING_TEXT = (
    rf"\A{_BLANKS}[+-]?(?:NaN|Infinity|(?:{_DECIMAL}|{_HEXADECIMAL})[fFdD]?){_BLANKS}\z"
)

_NUMERIC = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
_SUPPORTED = _NUMERIC + (T.BooleanType, T.StringType, T.BinaryType)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str) -> Column:
    """Split a line at every comma, dropping all trailing empty fields.

    A line made only of commas gives an empty array; leading and inner empty
    fields are kept.
    """
    trimmed = F.rtrim(_col(value), F.lit(","))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",", -1)
    )


def field_count(value: Column | str) -> Column:
    """Number of fields of a line under :func:`split_fields`."""
    return F.size(split_fields(value)).cast("int")


def is_supported(dtype: T.DataType) -> bool:
    """Whether the loader can convert text into ``dtype``."""
    return isinstance(dtype, _SUPPORTED)


def is_numeric(dtype: T.DataType) -> bool:
    """Whether a field of ``dtype`` can fail to convert."""
    return isinstance(dtype, _NUMERIC)


def parse_field(field: Column | str, dtype: T.DataType) -> Column:
    """Typed value of one text field, NULL when empty or not convertible.

    Numbers are guarded by the exact grammar above before Spark's cast, which
    is more lenient (it trims spaces from integers and accepts ``inf``).
    """
    f = _col(field)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        parsed = F.when(f.rlike(INTEGER_TEXT), f.try_cast(dtype))
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        parsed = F.when(f.rlike(FLOATING_TEXT), f.try_cast(dtype))
    elif isinstance(dtype, T.BooleanType):
        parsed = F.lower(f) == F.lit("true")
    elif isinstance(dtype, T.StringType):
        parsed = f
    elif isinstance(dtype, T.BinaryType):
        parsed = f.cast(T.BinaryType())
    else:
        raise ValueError(f"unsupported column type for text conversion: {dtype.simpleString()}")
    return F.when(f != F.lit(""), parsed)

