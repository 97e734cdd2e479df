"""Queries on sponsors, cohorts, careers and competition between contests."""

from pyspark.sql import DataFrame, SparkSession

from prizeledger.operators import activity, careers, issues, rankings, trends
from prizeledger.plans.output import decimals_to_doubles
from prizeledger.sources.tables import read_ledger


def solo_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each handle's high- and medium-severity issues, and those that no other handle found."""
    return decimals_to_doubles(
        issues.solo_findings(read_ledger(spark, data_dir).eligible())
    )


def sponsor_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payout, participation and high-severity issue metrics per sponsor and year."""
    return decimals_to_doubles(
        trends.sponsor_monitoring(read_ledger(spark, data_dir).dated)
    )


def period_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full leaderboards for each year and for the last 90 and 365 days."""
    return decimals_to_doubles(
        rankings.period_leaderboards(read_ledger(spark, data_dir).eligible())
    )


def year_to_date_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date totals, applying the latest year's cutoff to every year so they are comparable."""
    return decimals_to_doubles(
        trends.year_to_date_trend(read_ledger(spark, data_dir).dated)
    )


def coin_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payout and USD exchange rate per month and coin."""
    return decimals_to_doubles(trends.coin_payouts(read_ledger(spark, data_dir).dated))


def issue_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of handles per issue and the payout per finding, by year and severity."""
    return issues.issue_crowding(read_ledger(spark, data_dir).dated)


def payout_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payout, award count and distinct handles by year, sponsor and coin, with all subtotals."""
    return decimals_to_doubles(trends.payout_cube(read_ledger(spark, data_dir).dated))


def payout_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income inequality metrics per year."""
    return decimals_to_doubles(
        trends.payout_inequality(read_ledger(spark, data_dir).dated)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and earnings by month for each monthly cohort of new handles."""
    return decimals_to_doubles(
        activity.cohort_retention(read_ledger(spark, data_dir).dated)
    )


def monthly_participant_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned handles per month."""
    return activity.monthly_participant_flow(read_ledger(spark, data_dir).dated)


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each handle's longest streak of consecutive active months and its longest gap."""
    return activity.activity_streaks(read_ledger(spark, data_dir).dated)


def earnings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each handle's earnings per contest, with cumulative and trailing-year totals."""
    return decimals_to_doubles(
        careers.earnings_history(read_ledger(spark, data_dir).dated)
    )


def concurrent_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's number of overlapping contests and its participant count."""
    ledger = read_ledger(spark, data_dir)
    return activity.count_concurrent_contests(ledger.kept, ledger.contests)
