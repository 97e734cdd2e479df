"""Change detection between consecutive exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.money import total
from prizeledger.operators.joins import union_by_name
from prizeledger.operators.ordering import ranks
from prizeledger.schemas import CONTEST_COLUMNS


def union_exports(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union two exports, flagging the source of each row with ``is_current``."""
    return union_by_name(
        prior_df.withColumn("is_current", F.lit(False)),
        current_df.withColumn("is_current", F.lit(True)),
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per inserted, updated or deleted key, with its ``action`` and ``old`` and ``new`` values."""
    values = F.struct(*[name for name in new_df.columns if name not in key_cols])
    before, after = F.col("old"), F.col("new")
    action = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_df.select(*key_cols, values.alias("old"))
        .join(new_df.select(*key_cols, values.alias("new")), list(key_cols), "full")
        .where(~before.eqNullSafe(after))
        .withColumn("action", action)
    )


def contests_diff(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Diff two tables of clean contests, with one row per changed value and one per inserted or deleted contest."""

    def compare_column(name: str) -> Column:
        old, new = F.col("old")[name], F.col("new")[name]
        return F.struct(
            F.lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )

    is_update = F.col("action") == "update"
    comparisons = F.array(
        *[compare_column(name) for name in CONTEST_COLUMNS if name != "contestid"]
    )
    return (
        diff_rows(prior_df, current_df, ["contestid"])
        .select("contestid", "action", F.inline_outer(F.when(is_update, comparisons)))
        .where(~is_update | ~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def findings_diff(
    prior_awards_df: DataFrame, current_awards_df: DataFrame
) -> DataFrame:
    """Return the awards that were added, removed or changed.

    Rows have no stable primary key across exports, so they are compared by row count and total
    amount per contest, handle and finding.
    """
    is_current = F.col("is_current")
    usd = F.col("award_usd")
    key_cols = ["contest", "handle", "finding"]
    totals_df = (
        union_exports(prior_awards_df, current_awards_df)
        .fillna({"finding": ""})
        .groupBy(*key_cols)
        .agg(
            F.count_if(~is_current).alias("old_rows"),
            F.count_if(is_current).alias("new_rows"),
            total(F.when(~is_current, usd)).alias("old_usd"),
            total(F.when(is_current, usd)).alias("new_usd"),
        )
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    has_changed = (F.col("old_rows") != F.col("new_rows")) | (
        F.col("old_usd") != F.col("new_usd")
    )
    return totals_df.where(has_changed).select(
        *key_cols,
        change_type.alias("change"),
        "old_rows",
        "new_rows",
        "old_usd",
        "new_usd"
    )


def leaderboard_movement(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each handle's payout and rank on the prior and current leaderboards, and the places it gained."""
    combined_df = union_exports(prior_df, current_df).select(
        "is_current", "handle", "prize_money_usd"
    )
    is_current = F.col("is_current")
    usd = F.col("prize_money_usd")
    rank = F.col("rank")
    return (
        ranks(combined_df, "prize_money_usd", "handle", by=["is_current"])
        .groupBy("handle")
        .agg(
            F.max(F.when(~is_current, usd)).alias("old_usd"),
            F.max(F.when(is_current, usd)).alias("new_usd"),
            F.max(F.when(~is_current, rank)).alias("old_rank"),
            F.max(F.when(is_current, rank)).alias("new_rank"),
        )
        .withColumn("places_gained", F.col("old_rank") - F.col("new_rank"))
    )
