"""Cleaning expressions: lenient type coercion and free-text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing white space of any kind (spaces, tabs, line breaks).
_EDGE_SPACE = r"^\s+|\s+$"
# The first unsigned decimal number: ASCII digits, optional fraction after one '.'.
_FIRST_NUMBER = r"([0-9]+(\.[0-9]+)?)"


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_text(col: Column | str) -> Column:
    """Remove white space of any kind from both ends."""
    return F.regexp_replace(as_column(col), _EDGE_SPACE, "")


def to_double(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """A nullable double: unparseable text and NaN become NULL."""
    c = as_column(col)
    if isinstance(dtype, T.StringType):
        c = strip_text(c).try_cast("double")
    else:
        c = c.cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def to_int(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """A nullable integer: unparseable values become NULL."""
    c = as_column(col)
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("int")
    return c.try_cast("int")


def to_boolean(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """A nullable boolean; text such as 't', 'yes', '0' is read leniently."""
    c = as_column(col)
    if isinstance(dtype, T.BooleanType):
        return c
    if isinstance(dtype, T.StringType):
        return F.lower(strip_text(c)).try_cast("boolean")
    return c.try_cast("boolean")


def parse_bathrooms(col: Column | str) -> Column:
    """Number of bathrooms from free text such as '1.5 baths' or 'Half-bath'.

    After trimming and lower-casing: empty text is NULL; text mentioning a
    half bath is 0.5 even when it also holds digits; otherwise the first
    unsigned decimal number; otherwise NULL.
    """
    text = F.lower(strip_text(col))
    number = F.regexp_extract(text, _FIRST_NUMBER, 1)
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("double"))
        .when(text.contains("half-bath") | text.contains("half bath"), F.lit(0.5))
        .otherwise(F.when(number != "", number.try_cast("double")))
    )


def available_flag(col: Column | str = "available") -> Column:
    """1.0 for an available day, 0.0 otherwise; an unknown day counts as 0."""
    return F.when(as_column(col), F.lit(1.0)).otherwise(F.lit(0.0))
