"""Summing, rounding and formatting of decimal dollar amounts."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from prizeledger.schemas import CENTS, MONEY

# Captures the first dollar amount in a prize announcement.
DOLLAR_AMOUNT_PATTERN = r"\$([0-9][0-9,]*(?:\.[0-9]+)?)"

# Power of ten for each unit suffix in compact labels.
UNIT_EXPONENTS = {"k": 3, "m": 6, "b": 9}

# Prefix for negative amounts in each label style.
NEGATIVE_SIGNS = {"dashboard": "$-", "report": "-$"}


def total(amount: Column | str) -> Column:
    """Return the exact sum of a column, or zero instead of null for empty input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal to cents, with ties rounded away from zero."""
    return F.round(amount, 2)


def prize_pool(announcement: Column | str) -> Column:
    """Extract the first number that directly follows a ``$``. Suffixes such as ``k`` are ignored."""
    amount_str = F.replace(
        F.regexp_extract(announcement, DOLLAR_AMOUNT_PATTERN, 1), F.lit(",")
    )
    return F.nullif(amount_str, F.lit("")).try_cast(MONEY)


def money_label(amount: Column, style: Literal["dashboard", "report"]) -> Column:
    """Format a decimal amount as a compact label, e.g. ``$1.50k``.

    The unit is chosen before rounding, so 999,999 is ``$1000.00k``. A negative amount is
    ``$-1.50k`` on the dashboard and ``-$1.50k`` in the report.
    """
    magnitude = F.abs(amount)
    label = magnitude.cast(CENTS).cast("string")
    for unit, power in UNIT_EXPONENTS.items():
        scaled = (F.round(magnitude, 2 - power) / 10**power).cast(CENTS)
        label = F.when(
            magnitude >= 10**power, F.concat(scaled.cast("string"), F.lit(unit))
        ).otherwise(label)
    return F.concat(F.when(amount < 0, NEGATIVE_SIGNS[style]).otherwise("$"), label)
