"""Anomaly detection for award amounts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.categories import reasons
from prizeledger.functions.evaluation import with_pushdown_barrier
from prizeledger.operators.joins import lookup
from prizeledger.session import materialize, run_concurrently

# Minimum number of paid awards needed for a comparison baseline.
MIN_PEERS = 5

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_QUANTILE_ACCURACY = 1_000

# Awards in a peer group earn about the same multiple of their contest's baseline. The grade is the first
# letter of the finding id, and the number of finders is bucketed on a log2 scale.
_PEER_GROUP_KEY = ["grade", "split_band"]
_BANDS_PER_DOUBLING = 4

_OUTPUT_COLUMNS = (
    "row_no",
    "contest",
    "handle",
    "finding",
    "severity",
    "split",
    "award_coin",
    "award_usd",
)


def detect_award_anomalies(
    joined_awards: DataFrame, min_factor: float = 3.0, min_deviations: float = 4.0
) -> DataFrame:
    """Return the awards that need manual review, each with its ``expected_usd`` and ``reasons``.

    The expected amount is a contest baseline times a weight for the finding's grade and number of
    finders. Both are medians on a log scale, so they are robust to outliers. The medians come from
    mergeable sketches, so no contest has to fit in a single task. The reasons are:

    * ``above_peers``, ``below_peers``: off by ``min_factor``, and by ``min_deviations`` times the peer group's spread
    * ``coin_rate``: the USD exchange rate is off by ``min_factor`` from that coin's monthly median
    * ``unpaid``: the amount is zero, although most awards in the peer group are paid
    * ``negative``: the amount is below zero

    Awards without a parseable amount are handled by ``quality.flagged_findings``.
    """
    usd = F.col("award_usd")
    log_usd = F.col("log_usd")
    awards = materialize(
        joined_awards.dropna(subset="awardusd").select(
            *_OUTPUT_COLUMNS,
            "month",
            F.upper(F.substring("finding", 1, 1)).alias("grade"),
            F.round(F.log2("split") * _BANDS_PER_DOUBLING).alias("split_band"),
            F.upper("awardcoin").alias("coin"),
            F.log(usd).alias("log_usd"),
            (F.log(usd) - F.log("award")).alias("log_rate"),
        )
    )
    (baselines, peer_stats), coin_rates = run_concurrently(
        joined_awards.sparkSession,
        [lambda: _fit_median_polish(awards), lambda: _median_coin_rates(awards)],
    )
    enriched_awards = lookup(
        lookup(lookup(awards, baselines, "contest"), peer_stats, _PEER_GROUP_KEY),
        coin_rates,
        ["coin", "month"],
        "left",
    )

    has_enough_peers = (F.col("paid_in_contest") >= MIN_PEERS) & (
        F.col("paid_of_kind") >= MIN_PEERS
    )
    expected_log_usd = F.when(has_enough_peers, F.col("level") + F.col("weight"))
    tolerance = F.greatest(
        F.lit(math.log(min_factor)), F.col("spread") * min_deviations
    )
    anomaly_rules = {
        "above_peers": log_usd - expected_log_usd > tolerance,
        "below_peers": expected_log_usd - log_usd > tolerance,
        "coin_rate": F.abs(F.col("log_rate") - F.col("usual_rate"))
        > math.log(min_factor),
        "unpaid": (usd == 0) & F.col("mostly_paid") & (expected_log_usd > 0),
        "negative": usd < 0,
    }
    return enriched_awards.select(
        *_OUTPUT_COLUMNS,
        F.round(F.exp(expected_log_usd), 2).alias("expected_usd"),
        with_pushdown_barrier(reasons(anomaly_rules)).alias("reasons"),
    ).where(F.array_size("reasons") > 0)


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, _QUANTILE_ACCURACY)


def _fit_median_polish(awards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit contest baselines from initial peer group weights, then the final weights and spreads (median polish)."""
    log_usd = F.col("log_usd")
    quartiles = F.col("quartiles")
    initial_weights = materialize(
        awards.groupBy(*_PEER_GROUP_KEY).agg(_approx_median(log_usd).alias("weight"))
    )
    baselines = materialize(
        lookup(awards, initial_weights, _PEER_GROUP_KEY)
        .groupBy("contest")
        .agg(
            _approx_median(log_usd - F.col("weight")).alias("level"),
            F.count(log_usd).alias("paid_in_contest"),
        )
    )
    peer_stats = materialize(
        lookup(awards, baselines, "contest")
        .groupBy(*_PEER_GROUP_KEY)
        .agg(
            F.percentile_approx(
                log_usd - F.col("level"), [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
            ).alias("quartiles"),
            F.count(log_usd).alias("paid_of_kind"),
            (F.count(log_usd) * 2 > F.count("*")).alias("mostly_paid"),
        )
        .withColumns(
            {
                "weight": quartiles[1],
                "spread": (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV,
            }
        )
    )
    return baselines, peer_stats


def _median_coin_rates(awards: DataFrame) -> DataFrame:
    return materialize(
        awards.dropna(subset=["coin", "log_rate"])
        .groupBy("coin", "month")
        .agg(
            _approx_median(F.col("log_rate")).alias("usual_rate"),
            F.count("*").alias("quotes"),
        )
        .where(F.col("quotes") >= MIN_PEERS)
    )
