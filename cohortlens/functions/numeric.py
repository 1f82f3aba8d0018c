"""Numeric expressions: NaN handling, strict number parsing, closeness and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cohortlens.functions.text import col_of, strip_text

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def plain_number(c: Column | str) -> Column:
    """Text (or a number) read as a double when, stripped, it is a plain decimal number; else NULL."""
    text = strip_text(col_of(c).cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.cast("double"))


def to_double(c: Column | str, data_type=None) -> Column:
    """Coerce any column to double: numbers as they are (NaN as NULL), text by :func:`plain_number`."""
    c = col_of(c)
    if data_type is not None and data_type.typeName() in ("double", "float"):
        return nan_to_null(c.cast("double"))
    if data_type is not None and data_type.typeName() in ("long", "integer", "short", "byte", "decimal"):
        return c.cast("double")
    return plain_number(c)


def is_close(a: Column, b: Column, atol: float, rtol: float = 1e-5) -> Column:
    """``|a - b| <= atol + rtol * |b|``; NULL when either side is NULL."""
    return F.abs(a - b) <= F.lit(atol) + F.lit(rtol) * F.abs(b)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def flag(predicate: Column) -> Column:
    """A 0/1 flag that is never NULL: an unknown comparison gives 0."""
    return F.coalesce(predicate, F.lit(False)).cast("long")


def is_floating(data_type) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))
