"""Queries for the unfiltered dashboard views, the widgets for each saved filter, and the dashboard refresh."""

from pyspark.sql import DataFrame, SparkSession
from prizeledger.operators import careers, rankings, trends
from prizeledger.plans.output import decimals_to_doubles
from prizeledger.session import materialize, new_work_dir
from prizeledger.sources.tables import read_ledger, read_table


def _read_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_filters")


def top_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 handles by payout, each compared with the top earner."""
    return decimals_to_doubles(rankings.top_handles(read_ledger(spark, data_dir).shown))


def top_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 contests by payout, with their participant counts."""
    ledger = read_ledger(spark, data_dir)
    return decimals_to_doubles(rankings.top_contests(ledger.kept, ledger.contests))


def top_earners_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 handles by payout for each month."""
    return decimals_to_doubles(
        rankings.top_earners(read_ledger(spark, data_dir).shown, "month")
    )


def top_earners_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 handles by payout for each year."""
    return decimals_to_doubles(
        rankings.top_earners(read_ledger(spark, data_dir).shown, "year")
    )


def period_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total payout per month and per year."""
    return decimals_to_doubles(
        trends.period_payouts(read_ledger(spark, data_dir).shown)
    )


def period_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct handle count per week, month and year, and its share of the grain's maximum."""
    return trends.period_participants(read_ledger(spark, data_dir).shown)


def _load_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.careers(read_ledger(spark, data_dir).shown)


def participation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each handle's career summary: first and last contest, active months, payout and buckets."""
    return decimals_to_doubles(
        careers.participation_spans(materialize(_load_careers(spark, data_dir)))
    )


def span_payout_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handles by span bucket and payout bucket, and flag the ten largest segments."""
    return careers.span_payout_segments(_load_careers(spark, data_dir))


def span_payout_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the heatmap of career length by payout."""
    return careers.span_payout_density(_load_careers(spark, data_dir))
