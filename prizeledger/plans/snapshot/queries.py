"""Queries that build, publish or read the snapshot tables."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizeledger.jobs import sync
from prizeledger.jobs.downloads import publish_downloads
from prizeledger.jobs.history import publish_history
from prizeledger.jobs.merge import merge_results
from prizeledger.jobs.side_tables import publish_participant_sets
from prizeledger.operators import results
from prizeledger.operators.joins import union_by_name
from prizeledger.operators.ledger import Ledger
from prizeledger.plans.output import decimals_to_doubles
from prizeledger.schemas import (
    CONTEST_RESULTS_SCHEMA,
    LEADERBOARD_SCHEMA,
    conform_to_schema,
)
from prizeledger.session import run_concurrently, new_work_dir
from prizeledger.sources.csv_files import write_export
from prizeledger.sources.lookups import LOOKUPS, few_keys, filter_by_keys
from prizeledger.sources.snapshot import Snapshot
from prizeledger.sources.tables import (
    PRIOR_PREFIX,
    read_export,
    read_ledger,
    read_table,
)

# Prevents name collisions between the snapshot views and any raw table views in the session.
VIEW_PREFIX = "snapshot_"

# Analyst-style ad hoc query that applies the library's SQL functions to the stored string columns.
_CONTEST_SUMMARY_SQL = f"""
WITH paid AS (
    SELECT contest, count(*) AS awards, count_if(severity(finding) = 'high') AS high_awards, sum(awardusd) AS usd
    FROM {VIEW_PREFIX}findings
    GROUP BY contest
)
SELECT contestid AS contest, repo_slug(repo) AS repo_slug, week_label(parse_time(start_time)) AS week,
    money_label(prize_pool(amount)) AS pool_label, money_label(coalesce(usd, 0)) AS payout_label,
    coalesce(awards, 0) AS awards, coalesce(high_awards, 0) AS high_awards
FROM {VIEW_PREFIX}contests LEFT JOIN paid ON contest = contestid
"""


class _RefreshAborted(Exception):
    """Raised to deliberately abort a refresh before it completes."""


def contest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payout and counts per eligible contest and handle, as stored in a snapshot."""
    ledger = read_ledger(spark, data_dir)
    numbered_df = results.number_by_first_award(
        results.contest_results(ledger.kept, ledger.contests)
    )
    return decimals_to_doubles(conform_to_schema(numbered_df, CONTEST_RESULTS_SCHEMA))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time leaderboard, as stored in a snapshot."""
    ledger = read_ledger(spark, data_dir)
    numbered_df = results.number_by_first_award(
        results.leaderboard(ledger.kept, ledger.contests)
    )
    return decimals_to_doubles(conform_to_schema(numbered_df, LEADERBOARD_SCHEMA))


def sync_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both raw tables to CSV, run a full refresh from the exports, and return its control totals."""
    work_dir = new_work_dir(spark, "sync")
    export_paths = [f"{work_dir}/contests.csv", f"{work_dir}/findings.csv"]
    run_concurrently(
        spark,
        [
            partial(write_export, raw_df, path)
            for raw_df, path in zip(read_export(spark, data_dir), export_paths)
        ],
    )
    return decimals_to_doubles(
        sync.summarize_snapshot(
            sync.sync_exports(spark, *export_paths, f"{work_dir}/snapshot")
        )
    )


def sync_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from all downloaded files, and return each download's status and control totals."""
    published = publish_downloads(
        read_table(spark, data_dir, "export_files"), new_work_dir(spark, "downloads")
    )
    return decimals_to_doubles(published.read("downloads"))


def merge_contest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prior export's results, merge the current export into them, and return the changes."""
    results_dir = new_work_dir(spark, "results")
    merge_results(read_ledger(spark, data_dir, PRIOR_PREFIX), results_dir)
    return decimals_to_doubles(merge_results(read_ledger(spark, data_dir), results_dir))


def trailing_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trailing 30-, 90- and 365-day participants at each month end from stored daily bitmaps."""
    return publish_participant_sets(
        read_ledger(spark, data_dir).shown, new_work_dir(spark, "participants")
    ).trailing()
