"""Apportion each contest's payout by points, exact to the cent, and reconcile it with the amounts paid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from prizeledger.functions.money import round_to_cents
from prizeledger.operators.joins import lookup
from prizeledger.operators.ledger import join_contests
from prizeledger.operators.ordering import add_positions
from prizeledger.schemas import CENTS, MONEY
from prizeledger.session import materialize

_INTEGER_DECIMAL = DecimalType(38, 0)


def reproduce_awards(
    awards_df: DataFrame, contests_df: DataFrame, points_col: str = "slice"
) -> DataFrame:
    """Return ``points``, ``paid_usd``, ``due_usd`` and ``difference_usd`` per listed contest and normalized handle.

    Uses the largest remainder method. A contest's pot is the sum of its rounded payouts. Each handle is due a share
    proportional to its points, rounded down to whole cents; leftover cents go to the largest remainders, with ties
    broken by handle. Null and negative points count as 0. ``due_usd`` and ``difference_usd`` are null if the pot is
    negative or no handle has points.
    """
    totals_df = awards_df.groupBy("contest", "handle_norm").agg(
        F.sum(F.greatest(F.col(points_col).cast(MONEY), F.lit(0))).alias("points"),
        round_to_cents(F.sum("award_usd")).alias("paid_usd"),
    )
    payouts_df = materialize(join_contests(totals_df, contests_df, "left_semi"))
    pots_df = (
        payouts_df.groupBy("contest")
        .agg(
            _to_minor_units(F.sum("paid_usd"), 2).alias("pot"),
            _to_minor_units(F.sum("points"), MONEY.scale).alias("all_points"),
        )
        .where("pot >= 0 AND all_points > 0")
    )
    share = _multiply_divmod(
        F.col("pot"), _to_minor_units(F.col("points"), MONEY.scale), F.col("all_points")
    )
    shares_df = lookup(payouts_df, pots_df, "contest", "left").select(
        *payouts_df.columns, "pot", F.inline(F.array(share))
    )
    ranked_df = add_positions(
        shares_df, [F.desc("remainder"), "handle_norm"], by=["contest"]
    )
    leftovers_df = ranked_df.groupBy("contest").agg(
        (F.max("pot") - F.sum("quotient")).alias("left_over")
    )
    due_usd = (
        (F.col("quotient") + (F.col("position") <= F.col("left_over")).cast("int"))
        / 100
    ).cast(CENTS)
    return lookup(ranked_df, leftovers_df, "contest").select(
        *payouts_df.columns,
        due_usd.alias("due_usd"),
        (F.col("paid_usd") - due_usd).alias("difference_usd")
    )


def _to_minor_units(amount: Column, scale: int) -> Column:
    return (amount * 10**scale).cast(_INTEGER_DECIMAL)


def _multiply_divmod(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return the ``quotient`` and ``remainder`` of amount * numerator / denominator.

    Uses long division, one digit at a time, to avoid overflowing the 38-digit decimal precision.
    """

    def build_result(quotient: Column, remainder: Column) -> Column:
        return F.struct(
            quotient.cast(_INTEGER_DECIMAL).alias("quotient"),
            remainder.cast(_INTEGER_DECIMAL).alias("remainder"),
        )

    def process_digit(acc: Column, digit: Column) -> Column:
        dividend = acc["remainder"] * 10 + numerator * digit.cast("int")
        return build_result(
            acc["quotient"] * 10 + F.call_function("div", dividend, denominator),
            dividend % denominator,
        )

    return F.aggregate(
        F.split(amount.cast("string"), ""),
        build_result(F.lit(0), F.lit(0)),
        process_digit,
    )
