"""Column expressions that categorize rows by severity, career length, career payout and flag reason."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Finding id prefixes for each severity. Low-severity findings count as medium.
SEVERITY_PREFIXES = {"high": ("H-",), "medium": ("M-", "L-"), "gas": ("G-",)}

# Bucket labels mapped to inclusive upper bounds, in months and in dollars. The last bucket is unbounded.
SPAN_BUCKETS = {
    "1-3m": 3,
    "4-6m": 6,
    "7-12m": 12,
    "13-24m": 24,
    "25-48m": 48,
    "49m+": None,
}
PAYOUT_BUCKETS = {
    "<5k": 5_000,
    "5k-20k": 20_000,
    "20k-100k": 100_000,
    "100k-500k": 500_000,
    "500k+": None,
}
LOWEST_BUCKETED_PAYOUT = -1


def severity(finding: Column | str) -> Column:
    """Classify a finding as ``high``, ``medium``, ``gas`` or ``other`` by its id prefix, ignoring case."""
    prefix = F.substring(F.upper(finding), 1, 2)
    matches = [
        F.when(prefix.isin(*prefixes), name)
        for name, prefixes in SEVERITY_PREFIXES.items()
    ]
    return F.coalesce(*matches, F.lit("other"))


def span_bucket(months: Column) -> Column:
    """Return the bucket label for a career length in months."""
    return _bucket(months, SPAN_BUCKETS)


def payout_bucket(usd: Column) -> Column:
    """Return the bucket label for a career payout, or null if it is below the lowest bucket."""
    return F.when(usd >= LOWEST_BUCKETED_PAYOUT, _bucket(usd, PAYOUT_BUCKETS))


def bucket_sort_key(label: Column, buckets: Mapping[str, int | None]) -> Column:
    """Return a numeric sort key that orders bucket labels from lowest to highest."""
    return F.array_position(F.lit(list(buckets)), label)


def reasons(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in the order given."""
    return F.array_compact(
        F.array(
            *[F.when(condition, reason) for reason, condition in conditions.items()]
        )
    )


def _bucket(value: Column, buckets: Mapping[str, int | None]) -> Column:
    conditions = {
        label: value.isNotNull() if bound is None else value <= bound
        for label, bound in buckets.items()
    }
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
