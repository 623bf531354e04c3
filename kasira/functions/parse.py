"""Parsing staged text into typed values, strictly or leniently.

Strict parsers describe what a database load accepts; ``is_valid_*`` tell the
integrity checks which values would make a strict load fail. Lenient parsers
give NULL for anything they cannot read. All of them stay inside Spark's
built-in expressions, so they run in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casts read well-formed text many times faster than a format pattern does.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_FRACTION_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_DECIMAL_SHAPE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def parse_date(col: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL when it is not a valid calendar day."""
    return F.when(col.rlike(_DATE_SHAPE), col.try_cast("date"))


def parse_timestamp(col: Column, fraction: bool = False) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a timestamp without time zone, else NULL.

    With ``fraction`` a fractional second of up to 6 digits is also read, as a
    database timestamp column accepts it.
    """
    return F.when(col.rlike(_FRACTION_SHAPE if fraction else _TIMESTAMP_SHAPE), col.try_cast("timestamp_ntz"))


def parse_decimal(col: Column, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal text (surrounding spaces allowed) as ``decimal(p, s)``, rounded half up."""
    return F.when(col.rlike(_DECIMAL_SHAPE), F.trim(col).try_cast(f"decimal({precision},{scale})"))


def is_valid_decimal(col: Column, precision: int = 18, scale: int = 2) -> Column:
    """True when the text is a plain decimal with at most ``scale`` places and at most
    ``precision - scale`` integer digits (leading zeros not counted)."""
    return col.rlike(rf"^\s*[+-]?(?=\.?[0-9])0*[0-9]{{0,{precision - scale}}}(\.[0-9]{{0,{scale}}})?\s*$")


def is_valid_rounded_decimal(col: Column, precision: int, scale: int) -> Column:
    """True when the text, rounded half away from zero to ``scale`` places, fits ``decimal(p, s)``."""
    wide = F.when(col.rlike(_DECIMAL_SHAPE), F.trim(col).try_cast("decimal(38,18)"))
    return wide.isNotNull() & F.round(wide, scale).try_cast(f"decimal({precision},{scale})").isNotNull()


def parse_rounded_decimal(col: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half away from zero to ``scale`` places, as ``decimal(p, s)``."""
    wide = F.when(col.rlike(_DECIMAL_SHAPE), F.trim(col).try_cast("decimal(38,18)"))
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def parse_unrounded(col: Column) -> Column:
    """Decimal text at full precision (``decimal(38,18)``), for banding before rounding."""
    return F.when(col.rlike(_DECIMAL_SHAPE), F.trim(col).try_cast("decimal(38,18)"))


def parse_whole(col: Column, type_name: str, low: int, high: int) -> Column:
    """A whole number such as ``25`` or ``25.0``; fractions and out-of-range values are NULL."""
    num = F.when(col.rlike(_DECIMAL_SHAPE), F.trim(col).try_cast("decimal(38,18)"))
    ok = (num == F.floor(num)) & (num >= F.lit(low)) & (num <= F.lit(high))
    return F.when(ok, num.cast(type_name))


def parse_smallint(col: Column) -> Column:
    """A whole number as smallint; fractions and out-of-range values are NULL."""
    return parse_whole(col, "smallint", -32768, 32767)


def parse_int(col: Column) -> Column:
    """A whole number as int; fractions and out-of-range values are NULL."""
    return parse_whole(col, "int", -2147483648, 2147483647)
