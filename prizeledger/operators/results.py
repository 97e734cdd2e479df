"""Per-contest results and the leaderboard, the two snapshot aggregates, and the listings built on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.money import round_to_cents
from prizeledger.operators.ledger import (
    DEFAULT_MIN_YEAR,
    Ledger,
    is_eligible,
    join_contests,
)
from prizeledger.operators.ordering import add_positions
from prizeledger.schemas import LONG, MONEY_SUM

ALL_TIME = "all_time_official"

SEVERITY_COUNTS = {"high_all": "high", "med_all": "medium", "gas_all": "gas"}

# The additive columns of `aggregate_awards`, which are safe to re-aggregate.
TOTALS_FIELDS = {
    "award_usd": MONEY_SUM,
    **dict.fromkeys(["total_reports", *SEVERITY_COUNTS], LONG),
}


def severity_counts() -> list[Column]:
    """Return aggregate expressions that count awards by severity."""
    return [
        F.count_if(F.col("severity") == severity).alias(name)
        for name, severity in SEVERITY_COUNTS.items()
    ]


def aggregate_awards(
    awards: DataFrame, by: Sequence[str] = ("contest", "handle"), *extra_aggs: Column
) -> DataFrame:
    """Compute the unrounded payout, award counts and any ``extra_aggs`` for each group."""
    payout = F.sum("award_usd").alias("award_usd")
    return awards.groupBy(*by).agg(
        payout, F.count("*").alias("total_reports"), *severity_counts(), *extra_aggs
    )


def standings(totals: DataFrame) -> DataFrame:
    """Convert award totals to standings, rounding the payout once, after aggregation.

    The solo counts are zero placeholders in the stored tables; ``issues.solo_findings`` computes the real values.
    """
    solo_cols = dict.fromkeys(["high_solo", "med_solo"], F.lit(0).cast("long"))
    norm_cols = (
        {} if "handle_norm" in totals.columns else {"handle_norm": F.lower("handle")}
    )
    return totals.withColumns(
        {**norm_cols, "prize_money_usd": round_to_cents("award_usd"), **solo_cols}
    ).drop("award_usd")


def mark_all_time(df: DataFrame) -> DataFrame:
    """Add the all-time ``timeframe`` and null period bounds to leaderboard rows."""
    null_date = F.lit(None).cast("date")
    return df.withColumns(
        {
            "timeframe": F.lit(ALL_TIME),
            "period_start": null_date,
            "period_end": null_date,
        }
    )


def contest_details(
    contests: DataFrame, min_year: int = DEFAULT_MIN_YEAR, scope: Sequence[str] = ()
) -> DataFrame:
    """Filter to eligible contests and select the attributes stored with the results."""
    return contests.where(is_eligible(min_year)).select(
        *scope,
        "contest",
        F.col("repo_slug").alias("contest_report_repo"),
        "contest_sponsor",
        F.col("contest_title").alias("contest_desc"),
        "start_date",
        "end_date",
        "prize_pool_usd",
        F.year("start_date").alias("start_year"),
    )


def contest_results(
    awards: DataFrame,
    contests: DataFrame,
    min_year: int = DEFAULT_MIN_YEAR,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return payout and award counts per eligible contest and case-sensitive handle, with contest details.

    Awards are aggregated before the join, so it only processes one row per handle and contest.
    """
    results = standings(
        aggregate_awards(awards, [*scope, "contest", "handle"], _first_row_no())
    )
    return join_contests(
        results, contest_details(contests, min_year, scope), scope=scope
    )


def leaderboard(
    awards: DataFrame,
    contests: DataFrame,
    min_year: int = DEFAULT_MIN_YEAR,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return all-time payout and award counts per case-sensitive handle across eligible contests."""
    eligible_awards = join_contests(
        awards, contests.where(is_eligible(min_year)), "left_semi", scope
    )
    return mark_all_time(
        standings(
            aggregate_awards(eligible_awards, [*scope, "handle"], _first_row_no())
        )
    )


def eligible_totals(
    ledger: Ledger, min_year: int = DEFAULT_MIN_YEAR, scope: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`contest_results` before rounding, so the totals can be re-aggregated exactly."""
    return ledger.summed_and_joined(
        lambda awards: aggregate_awards(
            awards, [*scope, "contest", "handle"], _first_row_no()
        ),
        lambda contests: contest_details(contests, min_year, scope),
        scope,
    )


def leaderboard_from_totals(totals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build the :func:`leaderboard` from :func:`eligible_totals` instead of individual awards."""
    sums = [F.sum(name).alias(name) for name in TOTALS_FIELDS]
    return mark_all_time(
        standings(
            totals.groupBy(*scope, "handle").agg(
                *sums, F.min("first_row_no").alias("first_row_no")
            )
        )
    )


def _first_row_no() -> Column:
    return F.min("row_no").alias("first_row_no")


def number_by_first_award(standings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Assign a sequential ``id`` to result or leaderboard rows, in order of first appearance in the export."""
    return add_positions(standings, ["first_row_no"], scope).withColumnRenamed(
        "position", "id"
    )


def all_time_totals(results: DataFrame) -> DataFrame:
    """Rank lowercased handles by the sum of their already rounded per-contest payouts."""
    totals = results.groupBy("handle_norm").agg(
        F.sum("prize_money_usd").alias("total_usd")
    )
    return add_positions(totals, [F.desc("total_usd"), "handle_norm"]).select(
        "position", "handle_norm", "total_usd"
    )


def contest_payout_listing(results: DataFrame) -> DataFrame:
    """Assign a position to every result, ordered by contest start date and then payout, both descending."""
    columns = ["contest", "contest_sponsor", "handle", "prize_money_usd"]
    sort_keys = [F.desc("start_date"), F.desc("prize_money_usd"), "contest", "handle"]
    return add_positions(results.select("start_date", *columns), sort_keys).select(
        "position", *columns
    )


def get_handle_findings(
    findings: DataFrame, contests: DataFrame, handle: str, limit: int = 50
) -> DataFrame:
    """Return the first ``limit`` stored findings of a case-sensitive handle, with contest title and sponsor.

    Findings with no matching contest are kept. Awards from the feed have no id, so they sort after the
    exported ones, ordered by their remaining columns.
    """
    sort_keys = [F.asc_nulls_last(name) for name in findings.columns]
    handle_findings = (
        findings.where(F.col("handle") == handle).orderBy(*sort_keys).limit(limit)
    )
    contest_lookup = contests.select(
        F.col("contestid").alias("contest"), "title", "sponsor"
    )
    # An outer join cannot broadcast its preserved side, so semi-join down to the few matching contests first.
    matched_contests = contest_lookup.join(handle_findings, "contest", "left_semi")
    return (
        handle_findings.join(matched_contests, "contest", "left")
        .select(*findings.columns, "title", "sponsor")
        .orderBy(*sort_keys)
    )
