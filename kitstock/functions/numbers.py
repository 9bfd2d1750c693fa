"""Numeric parsing of free-text input, and arithmetic on quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitstock.functions.text import ColumnOrName, as_column

# A decimal number: optional sign, ASCII digits with an optional point, optional exponent.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Doubles of at least this magnitude are already integers and may overflow the bigint that ``floor`` returns.
_DOUBLE_INTEGER_THRESHOLD = float(2**53)


def null_to_zero(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))


def leading_number(text: ColumnOrName) -> Column:
    """Parse a string's numeric prefix, ignoring leading spaces: 12.5 for ``12.5 usd``, 0 for ``$5``.

    Returns null for null input.
    """
    numeric_prefix = F.regexp_extract(text, f"^ *({NUMBER_PATTERN})", 1)
    return F.when(F.isnotnull(text), null_to_zero(numeric_prefix.try_cast("double")))


def is_number(text: ColumnOrName) -> Column:
    """Return whether the entire string is a number, ignoring leading and trailing spaces."""
    return as_column(text).rlike(rf"^ *{NUMBER_PATTERN} *\z")


def round_down(number: Column) -> Column:
    """Return the floor of the number as a double."""
    return F.when(
        F.abs(number) < _DOUBLE_INTEGER_THRESHOLD, F.floor(number).cast("double")
    ).otherwise(number)


def nearest_int(number: Column) -> Column:
    """Round to the nearest integer, with ties away from zero, clamping to the 32-bit range."""
    clamped = (
        F.when(number < INT_MIN, INT_MIN)
        .when(number > INT_MAX, INT_MAX)
        .otherwise(number)
    )
    return F.round(clamped).cast("int")
