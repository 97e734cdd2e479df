"""Queries that replay full tables through a streaming job, restarting between batches, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from prizeledger.operators.joins import lookup
from prizeledger.plans.output import decimals_to_doubles
from prizeledger.session import new_work_dir
from prizeledger.sources.tables import read_contests, read_table
from prizeledger.streaming import standings
from prizeledger.streaming.sponsors import SponsorPayouts


def _replay_findings(
    spark: SparkSession, data_dir: str, job_class: type[standings.RunningAggregate]
) -> DataFrame:
    job = job_class(read_contests(spark, data_dir), new_work_dir(spark, "standings"))
    job.backfill(read_table(spark, data_dir, "findings"))
    return decimals_to_doubles(job.result())


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time leaderboard, updated incrementally as findings arrive."""
    return _replay_findings(spark, data_dir, standings.RunningLeaderboard)


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend, with past months updated by late-arriving findings."""
    return _replay_findings(spark, data_dir, standings.RunningMonthlyTrend)


def stream_participation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each handle's career summary, updated incrementally as findings arrive."""
    return _replay_findings(spark, data_dir, standings.RunningCareers)
