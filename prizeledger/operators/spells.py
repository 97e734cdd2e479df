"""Per-period ranking of values that span an interval of periods, without exploding to one row per period."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from prizeledger.operators.joins import union_by_name
from prizeledger.schemas import LONG
from prizeledger.session import materialize

_TIER_KEY = ["_level", "_is_edge"]


def rank_by_period(
    intervals: DataFrame, value_col: str, id_col: str, num_partitions: int
) -> DataFrame:
    """Add a ``ranks`` array with each interval's rank in every period from ``first`` to ``last``.

    The rank is 1 plus the number of intervals active in that period with a greater ``value_col``. Periods must be
    integers and values must not be null. Intervals are range-partitioned by value, and each task ranks one
    partition, offset by the per-period count of higher-valued intervals. ``id_col`` is a secondary partitioning
    key that spreads a large tie across partitions to avoid skew.
    """
    columns = intervals.columns

    def rank_tier(group: pa.Table) -> pa.Table:
        tier_rows = (
            group.filter(group["_period"].is_null())
            .select(columns)
            .sort_by([(value_col, "descending")])
        )
        rank_offsets = group.filter(group["_period"].is_valid())
        first = tier_rows["first"].to_numpy()
        last = tier_rows["last"].to_numpy()
        num_greater = (
            pc.rank(
                tier_rows[value_col].combine_chunks(), "descending", tiebreaker="min"
            )
            .to_numpy()
            .astype(np.int64)
            - 1
        )
        list_ends = np.cumsum(last - first + 1)
        ranks = np.empty(list_ends[-1], np.int64)
        for period, rank_offset in zip(
            rank_offsets["_period"].to_pylist(), rank_offsets["_above"].to_pylist()
        ):
            active_idx = np.flatnonzero((first <= period) & (period <= last))
            ranks[list_ends[active_idx] - 1 - (last[active_idx] - period)] = (
                1 + rank_offset + np.searchsorted(active_idx, num_greater[active_idx])
            )
        return tier_rows.append_column(
            "ranks",
            pa.ListArray.from_arrays(
                pa.array(np.append(0, list_ends), pa.int32()), ranks
            ),
        )

    tiered = _assign_tiers(intervals, value_col, id_col, num_partitions)
    partitioned = union_by_name(
        tiered, _count_higher_tier_intervals(tiered)
    ).repartitionById(num_partitions, F.col("_band"))
    schema = intervals.schema.toNullable().add("ranks", ArrayType(LONG))
    return partitioned.groupBy("_band", *_TIER_KEY).applyInArrow(rank_tier, schema)


def _assign_tiers(
    intervals: DataFrame, value_col: str, id_col: str, num_partitions: int
) -> DataFrame:
    """Add each interval's range partition id (``_band``) and tier key.

    Equal values share a tier, and a higher tier contains only greater values. Ties can span partitions only at
    their boundaries, so each boundary value forms one tier and each partition's interior forms another.
    The partitions are materialized because Spark resamples the range bounds on every evaluation.
    """
    range_partitioned = intervals.repartitionByRange(
        num_partitions, F.desc(value_col), id_col
    )
    with_partition_id = materialize(
        range_partitioned.withColumn("_band", F.spark_partition_id())
    )
    bounds = materialize(
        with_partition_id.groupBy("_band").agg(
            F.max(value_col).alias("_top"), F.min(value_col).alias("_bottom")
        )
    )
    is_boundary = F.col(value_col).isin(F.col("_top"), F.col("_bottom"))
    tier_cols = {
        "_level": F.when(is_boundary, F.col(value_col)).otherwise(F.col("_top")),
        "_is_edge": is_boundary,
    }
    return (
        with_partition_id.join(F.broadcast(bounds), "_band")
        .withColumns(tier_cols)
        .drop("_top", "_bottom")
    )


def _count_higher_tier_intervals(tiered: DataFrame) -> DataFrame:
    """For each partition, tier and period with intervals, count that period's intervals in higher tiers."""
    cumulative_window = Window.partitionBy("_period").orderBy(*map(F.desc, _TIER_KEY))
    higher_tier_count = F.sum("count").over(cumulative_window) - F.sum("count").over(
        Window.partitionBy("_period", *_TIER_KEY)
    )
    return (
        tiered.groupBy("_band", *_TIER_KEY, "first", "last")
        .count()
        .withColumn("_period", F.explode(F.sequence("first", "last")))
        .groupBy("_band", *_TIER_KEY, "_period")
        .agg(F.sum("count").alias("count"))
        .select("_band", *_TIER_KEY, "_period", higher_tier_count.alias("_above"))
    )
