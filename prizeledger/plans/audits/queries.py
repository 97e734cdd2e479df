"""Queries that validate an export, reconcile its totals, or diff it against the prior export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizeledger.functions.numbers import parse_money
from prizeledger.jobs.side_tables import publish_flagged_findings
from prizeledger.operators import apportionment, changes, issues, quality
from prizeledger.operators.ledger import Ledger
from prizeledger.operators.results import leaderboard
from prizeledger.plans.output import decimals_to_doubles
from prizeledger.session import new_work_dir
from prizeledger.sources.tables import (
    PRIOR_PREFIX,
    read_awards,
    read_contests,
    read_export,
    read_ledger,
    read_table,
)


def population_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each award population used by the report, the leaderboard and the dashboard."""
    raw_findings = read_table(spark, data_dir, "findings")
    return decimals_to_doubles(
        quality.population_funnel(raw_findings, read_ledger(spark, data_dir).contests)
    )


def flagged_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the findings that any total excludes or counts as zero, and return them with the reasons."""
    flagged = publish_flagged_findings(
        *read_export(spark, data_dir), new_work_dir(spark, "flagged")
    )
    return flagged.select("row_no", "contest", "handle", "awardusd", "reasons")


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column for blanks, padding, unparseable values, cardinality and length."""
    return quality.export_column_profile(*read_export(spark, data_dir))


def findings_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the awards added, removed or repriced since the prior export."""
    return decimals_to_doubles(
        changes.findings_diff(
            read_awards(spark, data_dir, PRIOR_PREFIX), read_awards(spark, data_dir)
        )
    )


def leaderboard_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each handle's change in rank and payout since the prior export."""
    ledgers = [read_ledger(spark, data_dir, PRIOR_PREFIX), read_ledger(spark, data_dir)]
    return decimals_to_doubles(
        changes.leaderboard_movement(
            *[leaderboard(ledger.kept, ledger.contests) for ledger in ledgers]
        )
    )


def leaderboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handles whose leaderboard total differs from the sum of their contest results."""
    return decimals_to_doubles(
        quality.leaderboard_reconciliation(read_ledger(spark, data_dir).eligible())
    )


def prize_pool_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contest's announced prize pool with the sum of its awards."""
    ledger = read_ledger(spark, data_dir)
    return decimals_to_doubles(
        quality.prize_pool_reconciliation(ledger.kept, ledger.contests)
    )


def award_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues whose declared split or points are inconsistent with their awards."""
    return issues.award_split_audit(read_awards(spark, data_dir))


def reproduce_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each contest's payout by points, to the cent, and compare with each handle's actual payout."""
    contests, findings = read_export(spark, data_dir)
    # Cleaning parses points as doubles, which are too imprecise to break ties for the last cent.
    ledger = Ledger.from_raw(
        contests, findings.withColumn("exact_slice", parse_money(F.col("slice")))
    )
    return decimals_to_doubles(
        apportionment.reproduce_awards(ledger.kept, ledger.contests, "exact_slice")
    )


def orphan_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contest ids in awards that match no contest, with the affected payout and a suggested fix."""
    ledger = read_ledger(spark, data_dir)
    return decimals_to_doubles(quality.orphan_contests(ledger.kept, ledger.contests))


def contests_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contests added or removed since the prior export, and each changed value."""
    return changes.contests_diff(
        read_contests(spark, data_dir, PRIOR_PREFIX), read_contests(spark, data_dir)
    )
