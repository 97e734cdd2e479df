"""Clean and validate raw export rows. Columns outside the export schema pass through unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.evaluation import built_once
from prizeledger.functions.numbers import parse_money, parse_number
from prizeledger.functions.text import cleaned, is_filled
from prizeledger.schemas import (
    CONTEST_COLUMNS,
    FINDING_COLUMNS,
    MONEY_COLUMNS,
    SCORE_COLUMNS,
)


class DuplicateContestError(ValueError):
    """Raised when an export has duplicate contest ids, which would duplicate those contests' awards in joins."""


@built_once
def _clean_contest_columns() -> dict[str, Column]:
    columns = {name: cleaned(F.col(name)) for name in CONTEST_COLUMNS}
    return columns | {"hide": F.coalesce(columns["hide"], F.lit(""))}


@built_once
def _clean_finding_columns() -> dict[str, Column]:
    parsers = dict.fromkeys(SCORE_COLUMNS, parse_number) | dict.fromkeys(
        MONEY_COLUMNS, parse_money
    )
    return {name: parsers.get(name, cleaned)(F.col(name)) for name in FINDING_COLUMNS}


def clean_contest_values(raw_df: DataFrame) -> DataFrame:
    """Trim all contest columns. Blanks become null, except that a blank ``hide`` becomes ``''``."""
    return raw_df.withColumns(_clean_contest_columns())


def clean_contests(raw_df: DataFrame) -> DataFrame:
    """Clean the contests that have an id. Times and amounts remain strings, and hidden contests are retained."""
    return clean_contest_values(raw_df.where(is_filled(F.col("contestid"))))


def clean_finding_values(raw_df: DataFrame) -> DataFrame:
    """Trim string columns and parse numeric columns. Blank and unparseable values become null."""
    return raw_df.withColumns(_clean_finding_columns())


def has_contest_and_handle() -> Column:
    """Return true if a raw finding has a non-blank contest and handle, otherwise false or null."""
    return is_filled(F.col("contest")) & is_filled(F.col("handle"))


def clean_findings(raw_df: DataFrame) -> DataFrame:
    """Clean the findings that have a contest and a handle. Orphaned and duplicate rows are retained."""
    return clean_finding_values(raw_df.where(has_contest_and_handle()))


def find_duplicate_contest_keys(
    contests_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate ids of clean contests per ``scope``, with total ``copies`` and distinct ``versions``."""
    return (
        contests_df.groupBy(*scope, "contestid")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*CONTEST_COLUMNS)).alias("versions"),
        )
        .where(F.col("copies") > 1)
    )


def require_unique_contests(contests_df: DataFrame) -> DataFrame:
    """Return clean contests unchanged, or raise :class:`DuplicateContestError`. Scans only the id column."""
    duplicates = (
        find_duplicate_contest_keys(contests_df)
        .select("contestid")
        .orderBy("contestid")
        .take(5)
    )
    if duplicates:
        ids = ", ".join(repr(row.contestid) for row in duplicates)
        raise DuplicateContestError(
            f"The export repeats contest ids, among them {ids}."
        )
    return contests_df
