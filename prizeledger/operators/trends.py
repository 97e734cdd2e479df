"""Payouts and participation per calendar period. Awards are assigned to periods by contest start date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from prizeledger.functions.money import round_to_cents
from prizeledger.functions.numbers import percent, ceil_div, ratio, share_of_max
from prizeledger.functions.text import sponsor_name
from prizeledger.functions.times import explode_periods, year_label
from prizeledger.operators.joins import with_global_aggregates
from prizeledger.operators.ledger import award_count, preaggregate_awards
from prizeledger.operators.ordering import add_positions
from prizeledger.session import materialize


def payout_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for payout rounded to cents, award count and exact distinct handle count."""
    return [
        round_to_cents(F.sum("award_usd")).alias("payout_usd"),
        award_count(df).alias("findings_count"),
        F.count_distinct("handle_norm").alias("unique_handles"),
    ]


def yearly_trend(dated_awards: DataFrame) -> DataFrame:
    """Return payout, award count and distinct handles per year, oldest first."""
    return (
        dated_awards.groupBy("year")
        .agg(*payout_aggregates(dated_awards))
        .orderBy("year")
    )


def monthly_trend(dated_awards: DataFrame) -> DataFrame:
    """Return payout, award count and distinct handles for each month with awards, newest first."""
    return (
        dated_awards.groupBy("month")
        .agg(*payout_aggregates(dated_awards))
        .orderBy(F.desc("month"))
    )


def income(dated_awards: DataFrame, grain: str) -> DataFrame:
    """Sum the unrounded ``award_usd`` per handle and ``grain`` (``month`` or ``year``)."""
    return dated_awards.groupBy("handle_norm", grain).agg(
        F.sum("award_usd").alias("award_usd")
    )


def daily_handle_totals(dated_awards: DataFrame) -> DataFrame:
    """Aggregate ``award_usd`` and the ``awards`` count per handle and start date, adding the global ``latest`` date."""
    return with_global_aggregates(
        materialize(preaggregate_awards(dated_awards, "handle_norm", "start_date")),
        latest=F.max("start_date"),
    )


def _previous_year_window(*partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(F.col("year").cast("int"))
        .rangeBetween(-1, -1)
    )


def year_to_date_trend(dated_awards: DataFrame) -> DataFrame:
    """Return the yearly trend with each year cut off at the month and day of the latest start date.

    The latest year is incomplete, so a fair year-over-year comparison needs the same cutoff in every year.
    """

    def month_and_day(date_col: str) -> Column:
        return F.substring(F.col(date_col).cast("string"), 6, 5)

    payout = F.col("payout_usd")
    previous_payout = F.max(payout).over(_previous_year_window())
    daily_totals = daily_handle_totals(dated_awards)
    return (
        daily_totals.where(month_and_day("start_date") <= month_and_day("latest"))
        .groupBy(
            year_label(F.col("start_date")).alias("year"),
            month_and_day("latest").alias("through"),
        )
        .agg(*payout_aggregates(daily_totals))
        .withColumn(
            "payout_change_pct",
            percent(payout - previous_payout, F.abs(previous_payout)),
        )
    )


def coin_payouts(dated_awards: DataFrame) -> DataFrame:
    """Return the payout, exchange rate and share of the monthly USD total per month and coin.

    Unlike on the dashboard, native amounts are never summed across coins. Coins are grouped case-insensitively,
    and the rate uses only awards whose native and USD amounts are both non-null.
    """
    has_both_amounts = F.col("award").isNotNull() & F.col("awardusd").isNotNull()
    rate = ratio(
        F.sum(F.when(has_both_amounts, F.col("awardusd"))),
        F.sum(F.when(has_both_amounts, F.col("award"))),
    )
    return (
        dated_awards.groupBy("month", F.upper("award_coin").alias("coin"))
        .agg(
            F.count("*").alias("findings_count"),
            F.sum("award_native").alias("native_amount"),
            round_to_cents(F.sum("award_usd")).alias("payout_usd"),
            rate.alias("usd_per_coin"),
        )
        .withColumn(
            "share_pct",
            percent(
                F.col("payout_usd"),
                F.sum("payout_usd").over(Window.partitionBy("month")),
            ),
        )
    )


def rank_periods_by_recency(periods: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each period's ``position`` within its grain, newest first."""
    recency_window = Window.partitionBy(*by, "grain").orderBy(F.desc("period"))
    return periods.withColumn("position", F.row_number().over(recency_window))


def period_payouts(dashboard_awards: DataFrame, ascending: bool = False) -> DataFrame:
    """Return the unrounded payout per month and per year, newest first for tables or ``ascending`` for charts."""
    monthly_totals = dashboard_awards.groupBy("year", "month").agg(
        F.sum("award_usd").alias("usd")
    )
    return (
        monthly_totals.select(explode_periods("month", "year"), "usd")
        .groupBy("grain", "period")
        .agg(F.sum("usd").alias("usd_amount"))
        .orderBy("grain", "period", ascending=[True, ascending])
    )


def period_participants(
    dashboard_awards: DataFrame, ascending: bool = False
) -> DataFrame:
    """Return the exact distinct handle count per week, month and year, and its share of the grain's maximum."""
    grouped = dashboard_awards.select(
        explode_periods("week", "month", "year"), "handle_norm"
    ).groupBy("grain", "period")
    return add_share_of_peak(
        grouped.agg(F.count_distinct("handle_norm").alias("participants")), ascending
    )


def add_share_of_peak(periods: DataFrame, ascending: bool = False) -> DataFrame:
    """Add ``participants`` as a share of the maximum within each grain, and sort by grain and period."""
    max_participants = F.max("participants").over(Window.partitionBy("grain"))
    with_share = periods.withColumn(
        "share_of_max", share_of_max(F.col("participants"), max_participants)
    )
    return with_share.orderBy("grain", "period", ascending=[True, ascending])


def payout_cube(dated_awards: DataFrame) -> DataFrame:
    """Cube payout, award count and distinct handles by year, sponsor and coin. A null dimension marks a subtotal.

    Awards are pre-aggregated per handle because the cube expands every input row into eight.
    """
    with_dimensions = dated_awards.withColumns(
        {"sponsor": sponsor_name("contest_sponsor"), "coin": F.col("award_coin")}
    )
    handle_totals = preaggregate_awards(
        with_dimensions, "year", "sponsor", "coin", "handle_norm"
    )
    return handle_totals.cube("year", "sponsor", "coin").agg(
        *payout_aggregates(handle_totals)
    )


def sponsor_monitoring(dated_awards: DataFrame) -> DataFrame:
    """Return payout, participation and high-severity issue metrics per sponsor and year."""
    is_high = F.col("severity") == "high"
    yearly_totals = dated_awards.groupBy(
        sponsor_name("contest_sponsor").alias("sponsor"), "year"
    ).agg(
        *payout_aggregates(dated_awards),
        F.count_distinct("contest").alias("contests_count"),
        F.count_if(is_high).alias("high_awards"),
        F.count_distinct("contest", F.when(is_high, F.upper("finding"))).alias(
            "high_issues"
        ),
    )
    payout = F.col("payout_usd")
    return yearly_totals.select(
        "sponsor",
        "year",
        "contests_count",
        "unique_handles",
        "findings_count",
        "payout_usd",
        percent(F.col("high_awards"), F.col("findings_count")).alias("high_pct"),
        "high_issues",
        ratio(payout, F.col("high_issues")).alias("usd_per_high_issue"),
        (payout - F.max(payout).over(_previous_year_window("sponsor"))).alias(
            "payout_change_usd"
        ),
    )


def payout_inequality(dated_awards: DataFrame) -> DataFrame:
    """Compute the Gini index, median, 90th percentile and top 1% share of incomes per year.

    Negative incomes are clamped to zero. In ascending order, the ``i``-th of ``n`` incomes ranks above
    ``i - 1`` others and below ``n - i``, which gives the Gini index without a pairwise self-join.
    """
    incomes = income(dated_awards, "year").withColumn(
        "award_usd", F.greatest("award_usd", F.lit(0))
    )
    usd = F.col("award_usd")
    i = F.col("position")
    n = F.col("group_size")
    pairwise_diff_sum = F.sum((2 * i - n - 1) * usd.cast("double"))
    return (
        add_positions(incomes, ["award_usd", "handle_norm"], by=["year"])
        .groupBy("year")
        .agg(
            F.count("*").alias("handles"),
            ratio(pairwise_diff_sum / F.count("*"), F.sum(usd)).alias("gini"),
            F.max(F.when(i == ceil_div(n, 2), usd)).alias("median_usd"),
            F.max(F.when(i == ceil_div(n * 9, 10), usd)).alias("p90_usd"),
            percent(F.sum(F.when(i > n - ceil_div(n, 100), usd)), F.sum(usd)).alias(
                "top_percent_share"
            ),
        )
    )
