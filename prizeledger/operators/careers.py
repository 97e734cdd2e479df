"""Career metrics per handle: participation span and earnings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prizeledger.functions.categories import (
    PAYOUT_BUCKETS,
    SPAN_BUCKETS,
    bucket_sort_key,
    payout_bucket,
    span_bucket,
)
from prizeledger.functions.money import round_to_cents
from prizeledger.functions.numbers import quotient, share_of_max
from prizeledger.functions.times import month_index, month_label
from prizeledger.operators.joins import lookup, with_global_aggregates
from prizeledger.operators.ordering import top
from prizeledger.session import materialize


def career_aggregates() -> list[Column]:
    """Return aggregate expressions for a handle's first and last contest start and unrounded total payout."""
    return [
        F.min("contest_start").alias("first_contest"),
        F.max("contest_start").alias("last_contest"),
        F.sum("award_usd").alias("total_payout_usd"),
    ]


def add_spans(aggregated_df: DataFrame) -> DataFrame:
    """Derive months, span and buckets from :func:`career_aggregates`. The span includes the first and last month."""
    first_contest = F.col("first_contest")
    last_contest = F.col("last_contest")
    span_months = month_index(last_contest) - month_index(first_contest) + 1
    return aggregated_df.withColumns(
        {
            "first_month": month_label(first_contest),
            "last_month": month_label(last_contest),
            "span_months": span_months,
            "span_bucket": span_bucket(span_months),
            "payout_bucket": payout_bucket(F.col("total_payout_usd")),
        }
    )


def careers(dated_df: DataFrame) -> DataFrame:
    """Return one row per normalized handle. The display spelling comes from the contest whose id sorts first."""
    return add_spans(
        dated_df.groupBy("handle_norm").agg(
            F.min(F.struct("contest", "handle"))["handle"].alias("handle"),
            F.count_distinct("month_index").cast("int").alias("active_months"),
            *career_aggregates(),
        )
    )


def participation_spans(careers_df: DataFrame) -> DataFrame:
    """Add each career's span and payout as shares of the overall maximum. Scans the input twice."""
    return with_global_aggregates(
        careers_df, longest=F.max("span_months"), richest=F.max("total_payout_usd")
    ).select(
        "handle_norm",
        "handle",
        "first_contest",
        "last_contest",
        "first_month",
        "last_month",
        "span_months",
        "active_months",
        "total_payout_usd",
        "span_bucket",
        "payout_bucket",
        share_of_max(F.col("span_months"), F.col("longest")).alias("span_share"),
        share_of_max(F.col("total_payout_usd"), F.col("richest")).alias("payout_share"),
    )


def top_earner_spans(dated_df: DataFrame, n: int = 25) -> DataFrame:
    """Return the spans of the top ``n`` handles by payout. Payouts are rounded only after ranking."""
    aggregated_df = dated_df.groupBy("handle_norm").agg(*career_aggregates())
    return add_spans(
        top(aggregated_df, n, [F.desc("total_payout_usd"), "handle_norm"])
    ).select(
        "position",
        "handle_norm",
        "first_month",
        "last_month",
        "span_months",
        round_to_cents("total_payout_usd").alias("payout_usd"),
    )


def span_payout_segments(careers_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Count handles by span bucket and payout bucket, ranked by descending count."""
    segments_df = (
        careers_df.dropna(subset="payout_bucket")
        .groupBy("span_bucket", "payout_bucket")
        .agg(F.count("*").alias("handles"))
    )
    sort_keys = [
        F.desc("handles"),
        bucket_sort_key(F.col("span_bucket"), SPAN_BUCKETS),
        bucket_sort_key(F.col("payout_bucket"), PAYOUT_BUCKETS),
    ]
    return top(segments_df, len(SPAN_BUCKETS) * len(PAYOUT_BUCKETS), sort_keys).select(
        "position",
        "span_bucket",
        "payout_bucket",
        F.concat_ws(" × ", "span_bucket", "payout_bucket").alias("combo"),
        "handles",
        (F.col("position") <= top_n).alias("is_top"),
    )


def span_payout_density(
    careers_df: DataFrame, span_bins: int = 20, payout_bins: int = 18
) -> DataFrame:
    """Count handles in equal-width bins of span by payout, with payouts rounded to the nearest thousand."""
    payout_thousands = (F.bround("total_payout_usd", -3) / 1000).cast("decimal(28,0)")
    points_df = materialize(
        careers_df.groupBy(
            F.col("span_months").alias("x"), payout_thousands.alias("y")
        ).count()
    )

    def assign_bin(axis: str, num_bins: int) -> Column:
        value = F.col(axis)
        axis_min = F.col(f"{axis}_min")
        axis_max = F.col(f"{axis}_max")
        bin_index = F.when(
            axis_max > axis_min,
            quotient((value - axis_min) * num_bins, axis_max - axis_min),
        ).otherwise(0)
        return F.least(bin_index + 1, F.lit(num_bins)).cast("int")

    return (
        with_global_aggregates(
            points_df,
            x_min=F.min("x"),
            x_max=F.max("x"),
            y_min=F.min("y"),
            y_max=F.max("y"),
        )
        .groupBy(
            assign_bin("x", span_bins).alias("span_bin"),
            assign_bin("y", payout_bins).alias("payout_bin"),
        )
        .agg(F.sum("count").alias("handles"))
    )


def earnings_history(dated_df: DataFrame, trailing_days: int = 365) -> DataFrame:
    """Return each handle's earnings per contest, with its cumulative and trailing totals as of that date.

    The window functions run over one row per handle and date, so partition size is bounded by the
    number of days regardless of how many contests a handle enters.
    """
    earnings_df = dated_df.groupBy("handle_norm", "contest", "start_date").agg(
        F.sum("award_usd").alias("contest_usd")
    )
    handle_window = Window.partitionBy("handle_norm").orderBy("day")
    daily_df = (
        earnings_df.groupBy("handle_norm", "start_date")
        .agg(F.sum("contest_usd").alias("usd"))
        .withColumn("day", F.unix_date("start_date"))
        .select(
            "handle_norm",
            "start_date",
            F.sum("usd").over(handle_window).alias("career_usd"),
            F.sum("usd")
            .over(handle_window.rangeBetween(1 - trailing_days, 0))
            .alias("trailing_usd"),
            (F.col("day") - F.lag("day").over(handle_window)).alias(
                "days_since_previous"
            ),
        )
    )
    return lookup(earnings_df, daily_df, ["handle_norm", "start_date"])
