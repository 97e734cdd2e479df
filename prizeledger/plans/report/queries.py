"""Queries for the individual report sections, and jobs that write the report and the income exports."""

from pyspark.sql import DataFrame, SparkSession
from prizeledger.operators import careers, rankings, trends
from prizeledger.plans.output import decimals_to_doubles
from prizeledger.session import new_work_dir
from prizeledger.sources.tables import read_awards, read_ledger


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payout, award count and distinct handles per year."""
    return decimals_to_doubles(trends.yearly_trend(read_ledger(spark, data_dir).dated))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payout, award count and distinct handles for each month with awards."""
    return decimals_to_doubles(trends.monthly_trend(read_ledger(spark, data_dir).dated))


def top_handles_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 handles by payout, with their award and contest counts."""
    return decimals_to_doubles(
        rankings.top_handles_all_time(read_awards(spark, data_dir))
    )


def top_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sponsors by total contest payout."""
    return decimals_to_doubles(
        rankings.top_sponsors(read_ledger(spark, data_dir).joined)
    )


def top_earner_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the participation spans of the top 25 handles by payout."""
    return decimals_to_doubles(
        careers.top_earner_spans(read_ledger(spark, data_dir).dated)
    )


def payout_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the total payout earned by the top 10 and top 25 handles."""
    return decimals_to_doubles(
        rankings.payout_concentration(read_awards(spark, data_dir))
    )


def latest_month_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 handles by payout in the latest month."""
    return decimals_to_doubles(
        rankings.latest_month_top(read_ledger(spark, data_dir).dated)
    )
