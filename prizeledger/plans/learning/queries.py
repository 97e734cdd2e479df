"""Queries that fit a model to the awards and return its output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from prizeledger.models import (
    aliases,
    anomalies,
    recommendations,
    returns,
    segments,
    strength,
    turnout,
)
from prizeledger.operators.careers import careers
from prizeledger.plans.output import decimals_to_doubles
from prizeledger.sources.tables import (
    NEXT_PREFIX,
    PRIOR_PREFIX,
    read_awards,
    read_ledger,
)


def handle_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate handles by earnings, adjusted for each contest's payout level and competitor strength."""
    return strength.estimate_handle_strength(read_ledger(spark, data_dir).joined)


def talent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster auditors into five segments by career span, active months and payout per active month."""
    return segments.cluster_handles(careers(read_ledger(spark, data_dir).shown))


def return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each auditor's probability of returning in the latest year, alongside the actual outcome."""
    return returns.predict_returning_handles(read_ledger(spark, data_dir).dated)


def turnout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual turnout for each contest in the latest year."""
    ledger = read_ledger(spark, data_dir)
    return turnout.forecast_turnout(ledger.kept, ledger.contests)


def sponsor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new sponsors per auditor, training on data from before the latest year."""
    return recommendations.recommend_sponsors(read_ledger(spark, data_dir).dated)


def unusual_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the awards whose amount is an outlier for their contest, severity, split and coin."""
    return decimals_to_doubles(
        anomalies.detect_award_anomalies(read_ledger(spark, data_dir).joined)
    )


def resolve_handle_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each handle in three consecutive exports to an auditor, with that auditor's career in the latest one."""
    exports = [
        read_awards(spark, data_dir, prefix)
        for prefix in (PRIOR_PREFIX, "", NEXT_PREFIX)
    ]
    latest_ledger = replace(read_ledger(spark, data_dir), kept=exports[-1])
    return decimals_to_doubles(
        aliases.merge_alias_careers(
            aliases.find_alias_groups(exports), latest_ledger.dated
        )
    )


def next_export_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the handles in the next export to auditors, accounting for renames and second accounts."""
    ledger = read_ledger(spark, data_dir)
    return decimals_to_doubles(
        aliases.resolve_handle_aliases(
            ledger.kept, read_awards(spark, data_dir, NEXT_PREFIX), ledger.contests
        )
    )
