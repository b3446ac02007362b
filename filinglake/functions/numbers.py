"""Numeric parsing and arithmetic that return null instead of non-finite results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.text import column

# Matches a decimal number, capturing the integer digits, fraction digits and exponent.
_DECIMAL_PATTERN = (
    r"^ *[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def number(text: Column | str) -> Column:
    """Parse a decimal string as a finite double. Values such as ``NaN``, ``1,204.50`` and ``12f`` return null."""
    text = column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def whole_number(text: Column | str) -> Column:
    """Parse a string such as ``1200.0`` or ``1.5e4`` as a bigint, or return null if it is not a 64-bit integer.

    The integer check uses the string's digits, since a double loses precision beyond 16 digits.
    """
    text = column(text)
    integer, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = F.length(
        F.regexp_extract(F.concat(integer, fraction), "^.*[1-9]", 0)
    )
    decimal_shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    return (
        F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(last_nonzero_pos == 0, 0)
        .when(
            last_nonzero_pos - F.length(integer) <= decimal_shift,
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null for a zero denominator or a non-finite result."""
    return finite_or_null(F.try_divide(numerator, denominator))


def format_double(value: Column) -> Column:
    """Format a double as a string that round-trips. Integers under 1e15 in magnitude have no point or exponent."""
    is_integer = (F.abs(value) < 1e15) & (value == F.rint(value))
    return F.when(is_integer, value.try_cast("bigint").cast("string")).otherwise(
        value.cast("string")
    )
