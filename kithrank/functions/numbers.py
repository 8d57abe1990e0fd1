"""Column expressions for parsing 64-bit numbers from strings. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    when,
)

MAX_LONG = 2**63 - 1
MAX_EXACT_IN_FLOAT = 2**53

_MAX_DIGITS = len(str(MAX_LONG))
_INTEGER = r"\A[+-]?[0-9]+\z"
# Capture groups: sign, integer digits, fraction digits, exponent.
_DECIMAL = r"\A\s*([+-]?)(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\s*\z"


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def strict_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long. Return null on whitespace, fractions, exponents or overflow."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def exact_id(text: Column) -> Column:
    """Parse a decimal as a long, truncating toward zero without precision loss: "12.7" is 12 and "1e3" is 1000."""
    return when(
        text.rlike(_DECIMAL), coalesce(text.try_cast("long"), _integer_part(text))
    )


def float_id(text: Column) -> Column:
    """Parse like ``exact_id``, but cast through a double, so adjacent IDs above 2^53 can collide."""
    return when(text.rlike(_DECIMAL), text.try_cast("double").try_cast("long"))


def nearest_float(number: Column) -> Column:
    """Round a long to the nearest double and cast it back, clamping 2^63 to 2^63 - 1."""
    return when(
        number.isNotNull(),
        coalesce(number.cast("double").try_cast("long"), lit(MAX_LONG)),
    )


def round_half_up(number: Column, decimals: int) -> Column:
    """Round a non-negative number half up to ``decimals`` places."""
    scale = 10.0**decimals
    return floor(number * scale + 0.5) / scale


def _integer_part(text: Column) -> Column:
    # Shift the decimal point in the string, because a cast to DECIMAL would round long fractions up.
    sign, integer, fraction, exponent = (
        regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer, fraction), lit("0"))
    width = length(digits) - length(fraction) + or_zero(exponent.try_cast("double"))
    shifted = concat(sign, rpad(digits, width.try_cast("int"), "0")).try_cast("long")
    return when((digits == "") | (width <= 0), 0).when(width <= _MAX_DIGITS, shifted)
