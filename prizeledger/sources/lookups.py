"""Snapshot lookups by contest, handle, sponsor or start date that avoid full table scans."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizeledger.functions.sql import quoted
from prizeledger.operators.joins import lookup as join_on
from prizeledger.sources.snapshot import Snapshot

# Maps each lookup name to its table and key columns.
LOOKUPS = {
    "findings.contest": ("findings", ["contest"]),
    "findings.handle": ("findings", ["handle"]),
    "findings.contest_handle": ("findings", ["contest", "handle"]),
    "contest_results.handle_norm": ("contest_results", ["handle_norm"]),
    "contest_results.start_date": ("contest_results", ["start_date"]),
    "contest_results.contest_sponsor": ("contest_results", ["contest_sponsor"]),
    "leaderboard_snapshots.handle_norm": ("leaderboard_snapshots", ["handle_norm"]),
}

# With this many keys most row groups match anyway, so a join is cheaper than a pushed-down IN filter.
MANY_KEYS_THRESHOLD = 10_000

Keys = Collection | DataFrame


def lookup_rows(
    spark: SparkSession, snapshot_root: str, lookup_name: str, *keys: Keys
) -> DataFrame:
    """Run one of the :data:`LOOKUPS` on the latest snapshot at ``snapshot_root``; see :func:`filter_by_keys`."""
    if lookup_name not in LOOKUPS:
        raise ValueError(f"A lookup is one of {', '.join(LOOKUPS)}.")
    return filter_by_keys(
        Snapshot.open(spark, snapshot_root).table(LOOKUPS[lookup_name][0]),
        lookup_name,
        *keys,
    )


def filter_by_keys(df: DataFrame, lookup_name: str, *keys: Keys) -> DataFrame:
    """Return the rows where every lookup column matches one of that column's ``keys``.

    Keys are a collection of values or a single-column DataFrame. Matching is exact, null never matches, and duplicate
    keys do not duplicate rows. Predicate pushdown skips year partitions, buckets and row groups with no matching key.
    """
    columns = LOOKUPS[lookup_name][1]
    if len(keys) != len(columns):
        raise ValueError(
            f"{lookup_name} takes one collection of keys for each of {', '.join(columns)}."
        )
    for column, column_keys in zip(columns, map(few_keys, keys)):
        data_type = df.schema[column].dataType
        if isinstance(column_keys, DataFrame):
            df = join_on(
                df,
                column_keys.toDF(column)
                .select(F.col(column).try_cast(data_type))
                .dropna(),
                column,
                "semi",
            )
            continue
        # Build a single SQL expression, because thousands of literals would each cost a JVM call.
        values = [
            f"try_cast({quoted(str(key))} AS {data_type.simpleString()})"
            for key in column_keys
        ] or ["NULL"]
        df = df.where(f"{column} IN ({', '.join(values)})")
        if column == "start_date":
            df = df.where(
                f"start_year IN ({', '.join(f'year({value})' for value in values)})"
            )
    return df


def few_keys(keys: Keys) -> Keys:
    """Return the distinct non-null keys, collecting a DataFrame only if it has fewer than :data:`MANY_KEYS_THRESHOLD`."""
    if not isinstance(keys, DataFrame):
        return set(keys) - {None}
    distinct_df = keys.dropna().distinct()
    values = [key for (key,) in distinct_df.take(MANY_KEYS_THRESHOLD)]
    return values if len(values) < MANY_KEYS_THRESHOLD else distinct_df
