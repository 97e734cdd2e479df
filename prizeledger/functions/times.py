"""Free-text timestamp parsing and calendar period helpers.

Contest times are wall-clock values. Nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prizeledger.functions.numbers import quotient, ceil_div

# Year 0 is invalid, although Spark would parse it, so those dates match without being captured.
ISO_TIME_PATTERN = (
    r"0000-\d\d-\d\d|(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?)"
)
MONTH_NAME_DATE_PATTERN = r"\A[A-Za-z]+ \d\d?, (?!0000)\d{4}\z"
SLASH_DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"

_MONTH_NAMES = "january february march april may june july august september october november december".split()
MONTH_SPELLINGS = [spelling for name in _MONTH_NAMES for spelling in (name[:3], name)]

_MICROS_PER_DAY = 86_400_000_000


def parse_time(text: Column) -> Column:
    """Parse trimmed text as ``timestamp_ntz``; return null if it contains no complete, valid date.

    The first ISO date anywhere in the text takes precedence, including its time if present. Any UTC
    offset is dropped so that a contest keeps its announced start date. Otherwise the whole string is
    parsed like ``Feb 7, 2021``, ``February 7, 2021``, ``2/7/2021`` or, as a fallback, ``13/02/2021``.
    These are rewritten as ISO strings because Spark's format-based parsing goes through a time zone.
    """

    def substring_between(
        start_delim: str, end_delim: str, occurrence: int = 1
    ) -> Column:
        return F.substring_index(
            F.substring_index(text, end_delim, occurrence), start_delim, -1
        )

    def to_iso_date(month: Column, day: Column) -> Column:
        return F.concat_ws("-", F.substring(text, -4, 4), month, day)

    month_number = ceil_div(
        F.array_position(
            F.lit(MONTH_SPELLINGS), F.lower(F.substring_index(text, " ", 1))
        ),
        2,
    )
    first = substring_between("/", "/")
    second = substring_between("/", "/", 2)
    slash_date = F.when(
        first.try_cast("int") <= 12, to_iso_date(first, second)
    ).otherwise(to_iso_date(second, first))
    return (
        F.when(
            text.rlike(MONTH_NAME_DATE_PATTERN),
            to_iso_date(month_number, substring_between(" ", ",")),
        )
        .when(text.rlike(SLASH_DATE_PATTERN), slash_date)
        .otherwise(F.regexp_extract(text, ISO_TIME_PATTERN, 1))
        .try_cast("timestamp_ntz")
    )


def year_label(time: Column) -> Column:
    """Format a date or wall-clock time as a year, e.g. ``2024``."""
    return F.substring(time.cast("date").cast("string"), 1, 4)


def month_label(time: Column) -> Column:
    """Format a date or wall-clock time as a month, e.g. ``2024-12``."""
    return F.substring(time.cast("date").cast("string"), 1, 7)


def week_label(time: Column) -> Column:
    """Format a date or wall-clock time as an ISO year and week, e.g. ``2020-W53`` for 2021-01-03."""
    return F.concat(
        _zero_pad(F.extract(F.lit("YEAROFWEEK"), time), 4),
        F.lit("-W"),
        _zero_pad(F.weekofyear(time), 2),
    )


def month_index(time: Column | str) -> Column:
    """Return a sequential month index, so consecutive months differ by one even across year boundaries."""
    return F.year(time) * 12 + F.month(time) - 1


def month_index_to_label(index: Column) -> Column:
    """Convert a :func:`month_index` to its :func:`month_label`."""
    return F.concat(
        _zero_pad(quotient(index, 12), 4), F.lit("-"), _zero_pad(index % 12 + 1, 2)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(instant)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(quotient(midnight_micros, _MICROS_PER_DAY).cast("int"))


def explode_periods(*grains: str) -> Column:
    """Generate one ``(grain, period)`` row for each of the named period columns."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(grain).alias("grain"), F.col(grain).alias("period"))
                for grain in grains
            ]
        )
    )


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
