"""Row-level queries over the exports, and key uniqueness checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizeledger.operators import cleaning
from prizeledger.operators.enrichment import add_severity_flags, enrich_contests
from prizeledger.operators.ordering import add_dense_ids
from prizeledger.plans.output import decimals_to_doubles
from prizeledger.schemas import CONTEST_COLUMNS, FINDING_COLUMNS
from prizeledger.sources.payloads import decode_files
from prizeledger.sources.tables import (
    read_awards,
    read_contests,
    read_ledger,
    read_table,
)


def read_contest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of all downloaded contest files, matching columns by header name."""
    return decode_files(read_table(spark, data_dir, "export_files"), "contests").select(
        "file_id", *CONTEST_COLUMNS
    )


def read_finding_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of all downloaded findings files, matching columns by header name."""
    return decode_files(read_table(spark, data_dir, "export_files"), "findings").select(
        "file_id", *FINDING_COLUMNS
    )


def duplicate_contest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contest ids that are duplicated within a download."""
    contests = cleaning.clean_contests(
        decode_files(read_table(spark, data_dir, "export_files"), "contests")
    )
    return cleaning.find_duplicate_contest_keys(contests, scope=["download_id"])


def clean_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned contests as stored in a snapshot. Fails on duplicate ids."""
    return read_contests(spark, data_dir)


def clean_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned findings as stored in a snapshot, with parsed numeric columns and ids in export order."""
    findings = add_dense_ids(
        cleaning.clean_findings(read_table(spark, data_dir, "findings")), "row_no"
    )
    return decimals_to_doubles(findings.select("id", *FINDING_COLUMNS))


def contest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's start time, dates and calendar periods, parsed from free text."""
    return enrich_contests(read_contests(spark, data_dir)).select(
        F.col("contest").alias("contestid"),
        "contest_start",
        "start_date",
        "end_date",
        "year",
        "month",
        "week",
    )


def contest_pools_and_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's USD prize pool and repository slug, parsed from free text."""
    contests = enrich_contests(read_contests(spark, data_dir))
    return decimals_to_doubles(
        contests.select(
            F.col("contest").alias("contestid"), "prize_pool_usd", "repo_slug"
        )
    )


def classified_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each award with its lowercased handle, defaults for missing amounts and coin, and severity flags."""
    awards = add_severity_flags(read_awards(spark, data_dir))
    return decimals_to_doubles(
        awards.select(
            "row_no",
            "handle_norm",
            "award_usd",
            "award_native",
            "award_coin",
            "is_high",
            "is_med",
            "is_gas",
        )
    )


def joined_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each award that matches a contest, with the contest's title, sponsor, repository and start time."""
    award_cols = [
        "row_no",
        "contest",
        "handle",
        "handle_norm",
        "finding",
        "award_native",
        "award_coin",
        "award_usd",
    ]
    contest_cols = ["contest_title", "contest_sponsor", "repo", "contest_start"]
    return decimals_to_doubles(
        read_ledger(spark, data_dir).joined.select(*award_cols, *contest_cols)
    )


def eligible_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned findings that count towards the stored results and leaderboard."""
    return decimals_to_doubles(
        read_ledger(spark, data_dir).eligible().select("row_no", *FINDING_COLUMNS)
    )
