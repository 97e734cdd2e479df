"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.text import sponsor_name
from prizeledger.functions.times import explode_periods
from prizeledger.operators.enrichment import add_periods
from prizeledger.operators.rankings import DEFAULT_TOP_N, top_sponsors

# Sketches with 2**14 entries estimate distinct counts with a standard error below 1%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# This many counters keeps the frequency error below 0.05% of the row count.
FREQUENCY_COUNTERS = 6_000


def daily_participant_sketches(dashboard_awards: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of handles per ``start_date``, each at most 16 kB."""
    return dashboard_awards.groupBy("start_date").agg(
        F.hll_sketch_agg("handle_norm", SKETCH_BITS).alias("sketch")
    )


def estimate_participants(daily_sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct handles per week, month and year, and overall."""
    with_periods = add_periods(
        daily_sketches.withColumnRenamed("start_date", "contest_start")
    ).withColumn("all", F.lit("all"))
    return (
        with_periods.select(explode_periods("week", "month", "year", "all"), "sketch")
        .groupBy("grain", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "participants_estimate"
            )
        )
    )


def estimate_award_quantiles(dated_awards: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of individual award amounts per year and severity."""
    percentiles = (50, 90, 99)
    usd = F.col("award_usd").cast("double")
    estimates = F.percentile_approx(
        usd, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        dated_awards.groupBy("year", "severity")
        .agg(F.count("*").alias("findings_count"), estimates.alias("estimates"))
        .withColumns(
            {f"p{p}_usd": F.col("estimates")[i] for i, p in enumerate(percentiles)}
        )
        .drop("estimates")
    )


def estimate_frequent_handles(
    dated_awards: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Return the heavy hitters: handles estimated to account for at least ``min_share`` of a year's awards."""
    k = math.ceil(2 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("handle_norm"), F.lit(k), F.lit(FREQUENCY_COUNTERS)
    )
    return (
        dated_awards.groupBy("year")
        .agg(F.count("*").alias("year_rows"), top_k.alias("leaders"))
        .select(
            "year",
            "year_rows",
            F.inline("leaders").alias("handle_norm", "rows_estimate"),
        )
        .where(F.col("rows_estimate") >= F.col("year_rows") * min_share)
        .select("year", "handle_norm", "year_rows", "rows_estimate")
    )


def estimate_sponsor_overlap(
    joined_awards: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Estimate the union and intersection sizes of the handle sets for each pair of the top ``n`` sponsors."""
    top_sponsor_names = F.broadcast(top_sponsors(joined_awards, n).select("sponsor"))
    sponsor_sketches = (
        joined_awards.withColumn("sponsor", sponsor_name("contest_sponsor"))
        .join(top_sponsor_names, "sponsor", "left_semi")
        .groupBy("sponsor")
        .agg(F.theta_sketch_agg("handle_norm", SKETCH_BITS).alias("sketch"))
    )
    pairs = (
        sponsor_sketches.agg(
            F.sort_array(F.collect_list(F.struct("sponsor", "sketch"))).alias("leaders")
        )
        .select("leaders", F.posexplode("leaders").alias("index", "a"))
        .select("a", F.explode(F.slice("leaders", F.col("index") + 2, n)).alias("b"))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return pairs.select(
        F.col("a.sponsor").alias("sponsor_a"),
        F.col("b.sponsor").alias("sponsor_b"),
        union_size.alias("union_estimate"),
        F.least(intersection_size, union_size).alias("shared_estimate"),
    )
