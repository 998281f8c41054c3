"""Column expressions that turn exported text into numbers.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen and works with ANSI mode on (no expression here can raise on bad
input).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent-form decimal number, optionally signed.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Not-a-number and the infinities, spelled as Spark and most exporters write them.
SPECIAL_NUMBER = r"^(?i)([+-]?(inf|infinity)|nan)$"

INFINITY = float("inf")


def trim_text(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_number(c: Column) -> Column:
    """Read text as a double.

    Plain and exponent forms parse; ``NaN`` gives NaN and ``Infinity`` gives
    infinity.  Empty text, thousands commas, units, words and null give null.
    Surrounding whitespace is ignored.  Forms Java would also accept, such as
    ``1.5d`` or hexadecimal, are rejected on purpose.
    """
    t = trim_text(c.cast("string"))
    return F.when(t.rlike(PLAIN_NUMBER) | t.rlike(SPECIAL_NUMBER), t.try_cast("double"))


def parse_label(c: Column) -> Column:
    """Read a class label: a number truncated toward zero, as int.

    ``"1.0"`` and ``"1.9"`` both give 1.  Null, NaN, infinities, out-of-range
    values and non-numbers give null.
    """
    return parse_number(c).try_cast("int")


def finite_or_zero(c: Column) -> Column:
    """Replace null, NaN and +/-infinity by 0.0; keep every other value.

    Spark orders NaN above infinity, so one comparison finds all three.
    """
    return F.when(F.abs(c) < F.lit(INFINITY), c).otherwise(F.lit(0.0))


def to_double(c: Column, data_type: str) -> Column:
    """Coerce a column of the given Spark simple type name to double.

    Strings parse with :func:`parse_number`; booleans give 0 or 1; timestamps
    give epoch seconds; dates give null (they carry no usable number);
    numbers are widened.  Other types give null.
    """
    if data_type == "string":
        return parse_number(c)
    if data_type == "boolean":
        return c.cast("int").cast("double")
    if data_type.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double") / F.lit(1e6)
    if data_type == "date":
        return F.lit(None).cast("double")
    if data_type in ("double", "float", "int", "bigint", "smallint", "tinyint") or data_type.startswith("decimal"):
        return c.cast("double")
    return F.lit(None).cast("double")
