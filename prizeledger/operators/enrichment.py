"""Enrich clean contests and findings with the derived columns used by analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.functions import times
from prizeledger.functions.categories import severity
from prizeledger.functions.evaluation import built_once, with_pushdown_barrier
from prizeledger.functions.money import prize_pool
from prizeledger.functions.text import repo_slug

DEFAULT_COIN = "USD"

# Host and organization of the contest site's own repositories.
DEFAULT_REPO_HOME = "git.example.org/audit-org"


@built_once
def _period_columns() -> dict[str, Column]:
    start = F.col("contest_start")
    return {
        "start_date": start.cast("date"),
        "year": times.year_label(start),
        "month": times.month_label(start),
        "week": times.week_label(start),
        "month_index": times.month_index(start),
    }


@built_once
def _derived_contest_columns(repo_home: str) -> dict[str, Column]:
    return {
        "contest_start": with_pushdown_barrier(times.parse_time(F.col("start_time"))),
        "end_date": times.parse_time(F.col("end_time")).cast("date"),
        "prize_pool_usd": prize_pool("amount"),
        "repo_slug": repo_slug("repo", repo_home),
    }


@built_once
def _derived_award_columns() -> dict[str, Column]:
    return {
        "handle_norm": F.lower("handle"),
        "severity": severity("finding"),
        "award_usd": F.coalesce("awardusd", F.lit(0)),
        "award_native": F.coalesce("award", F.lit(0)),
        "award_coin": F.coalesce("awardcoin", F.lit(DEFAULT_COIN)),
    }


def add_periods(df: DataFrame) -> DataFrame:
    """Add ``start_date``, ``year``, ``month``, ``week`` and ``month_index``, derived from ``contest_start``."""
    return df.withColumns(_period_columns())


def enrich_contests(
    contests_df: DataFrame, repo_home: str = DEFAULT_REPO_HOME
) -> DataFrame:
    """Add ``contest_start`` with its periods, ``end_date``, ``prize_pool_usd`` and ``repo_slug`` to clean contests.

    Id, title and sponsor are renamed to ``contest``, ``contest_title`` and ``contest_sponsor``. This runs
    before any join, so free text is parsed once per contest rather than once per award.
    """
    renames = {
        "contestid": "contest",
        "title": "contest_title",
        "sponsor": "contest_sponsor",
    }
    return add_periods(
        contests_df.withColumns(_derived_contest_columns(repo_home))
    ).withColumnsRenamed(renames)


def classify_awards(findings_df: DataFrame) -> DataFrame:
    """Add ``handle_norm``, ``severity``, ``award_usd``, ``award_native`` and ``award_coin`` to clean findings.

    The added columns are never null: amounts default to 0 and the coin defaults to USD.
    """
    return findings_df.withColumns(_derived_award_columns())


def add_severity_flags(awards_df: DataFrame) -> DataFrame:
    """Add ``is_high``, ``is_med`` and ``is_gas``, each 0 or 1."""
    flags = {"is_high": "high", "is_med": "medium", "is_gas": "gas"}
    return awards_df.withColumns(
        {
            flag: (F.col("severity") == level).cast("int")
            for flag, level in flags.items()
        }
    )
