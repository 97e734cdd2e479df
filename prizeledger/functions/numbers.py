"""Numeric parsing for export strings, plus ratio and division helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prizeledger.functions.text import WHITESPACE_PATTERN
from prizeledger.schemas import MONEY

MAX_MAGNITUDE = 1e18

# Fast path for nearly all values: matches are below MAX_MAGNITUDE and need no further validation.
PLAIN_NUMBER_PATTERN = r"\A[+-]?\d{1,18}+(?:\.\d++)?+\z"

_PADDED_TEMPLATE = rf"\A{WHITESPACE_PATTERN}*+(?:%s){WHITESPACE_PATTERN}*+\z"
_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"

NUMERIC_TOKEN_PATTERN = _PADDED_TEMPLATE % r"[-+.,\deE]++"
SCIENTIFIC_NOTATION_PATTERN = (
    _PADDED_TEMPLATE % rf"{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?"
)

# Matches zero with any exponent, or any value with a huge negative exponent. A decimal cast would
# reject the former and expand the latter digit by digit.
EFFECTIVE_ZERO_PATTERN = (
    _PADDED_TEMPLATE
    % rf"(?![.+-]*+[0.]*+[1-9]){_MANTISSA_PATTERN}[eE][+-]?\d++|{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}}+"
)


def _sanitize_numeric_string(text: Column) -> Column:
    """Return a string that is safe to cast, or null if invalid. A plain cast would accept ``12d`` and ``NaN``."""
    without_commas = F.replace(text, F.lit(","))
    return (
        F.when(text.rlike(PLAIN_NUMBER_PATTERN), text)
        .when(~text.rlike(NUMERIC_TOKEN_PATTERN), None)
        .when(without_commas.rlike(EFFECTIVE_ZERO_PATTERN), "0")
        .when(
            without_commas.rlike(SCIENTIFIC_NOTATION_PATTERN),
            F.regexp_replace(without_commas, WHITESPACE_PATTERN, ""),
        )
    )


def parse_money(text: Column) -> Column:
    """Parse an amount as a decimal with scale 10; return null if it is malformed or its magnitude is 1e18 or more.

    Surrounding whitespace, commas, a sign and an exponent are allowed.
    """
    return _sanitize_numeric_string(text).try_cast(MONEY)


def parse_number(text: Column) -> Column:
    """Parse a double using the same rules as :func:`parse_money`. The result is never NaN or infinite."""
    value = _sanitize_numeric_string(text).cast("double")
    # Multiplying makes the value a common subexpression, so codegen emits a separate method for it.
    # Inlining it for every column of a finding would generate a method too large for the JVM to compile.
    return value * F.when(
        (F.abs(value) < MAX_MAGNITUDE) | text.rlike(PLAIN_NUMBER_PATTERN), 1
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return ratio(numerator.cast("double") * 100, denominator)


def share_of_max(value: Column, max_value: Column) -> Column:
    """Return a bar length as a percentage of ``max_value``, clamped to 0-100. A non-positive maximum counts as 1."""
    share = percent(value, F.when(max_value > 0, max_value).otherwise(1))
    return F.when(share < 0, 0.0).when(share > 100, 100.0).otherwise(share)


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding floating-point rounding errors."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer, rounding up."""
    return quotient(dividend + (divisor - 1), divisor)
