"""Approximate queries that accept a small, known error in exchange for bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from prizeledger.jobs.side_tables import (
    estimate_participants_from_sketches,
    publish_participant_sketches,
)
from prizeledger.operators import sketches
from prizeledger.session import new_work_dir
from prizeledger.sources.tables import read_ledger


def approx_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per day, then estimate the participants per period from the stored sketches only."""
    sketch_dir = new_work_dir(spark, "sketches")
    publish_participant_sketches(read_ledger(spark, data_dir), sketch_dir)
    return estimate_participants_from_sketches(spark, sketch_dir)


def approx_award_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of award amounts per year and severity."""
    return sketches.estimate_award_quantiles(read_ledger(spark, data_dir).dated)


def approx_frequent_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent handles (heavy hitters) in each year's awards."""
    return sketches.estimate_frequent_handles(read_ledger(spark, data_dir).dated)


def approx_sponsor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the auditor overlap between each pair of the top 20 sponsors."""
    return sketches.estimate_sponsor_overlap(read_ledger(spark, data_dir).joined)
