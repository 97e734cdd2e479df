"""Salting and repartitioning helpers that bound partition size, so several steps can reuse one shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.numbers import ceil_div
from prizeledger.operators.joins import lookup
from prizeledger.session import materialize, run_with_metrics, num_shuffle_partitions

# Keys with more rows than this are split into salt buckets (lanes) of about this size.
LANE_ROWS = 250_000


def salt_hot_keys(rows: DataFrame, key: str, salt_by: str) -> tuple[DataFrame, int]:
    """Return ``rows`` with a ``lane`` salt column, and the total row count.

    For hot values of ``key``, the salt is derived from a hash of ``salt_by``. For all others it is null.
    """

    def materialize_hot_keys(counts_df: DataFrame) -> DataFrame:
        return materialize(
            counts_df.select(
                key, ceil_div(F.col("count"), LANE_ROWS).alias("lanes")
            ).where("lanes > 1")
        )

    hot_keys_df, metrics = run_with_metrics(
        rows.groupBy(key).count(), materialize_hot_keys, size=F.sum("count")
    )
    joined_df = lookup(rows, F.broadcast(hot_keys_df), key, "left")
    return (
        joined_df.withColumn("lane", F.pmod(F.xxhash64(salt_by), "lanes")).drop(
            "lanes"
        ),
        metrics["size"],
    )


def repartition_by_pair(
    pairs_df: DataFrame, first: str, second: str, count: int
) -> DataFrame:
    """Co-locate equal pairs, given an approximate row ``count``. Grouping on keys that include ``cell`` needs no shuffle.

    Partitions form a square grid. An id maps to a single grid row or column, so partial aggregation per id is
    effective within each task, while the pairs of a hot id are still spread across partitions.
    """
    grid_size = math.ceil(
        math.sqrt(num_shuffle_partitions(pairs_df.sparkSession, count))
    )
    grid_row, grid_col = (
        F.pmod(F.hash(name), F.lit(grid_size)) for name in (first, second)
    )
    return pairs_df.withColumn("cell", grid_row * grid_size + grid_col).repartitionById(
        grid_size * grid_size, F.col("cell")
    )
