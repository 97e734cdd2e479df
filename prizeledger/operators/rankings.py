"""Rankings of handles, contests and sponsors by payout. Ties are broken by name, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prizeledger.functions.money import round_to_cents, total
from prizeledger.functions.numbers import percent, share_of_max
from prizeledger.functions.text import sponsor_name
from prizeledger.functions.times import year_label
from prizeledger.operators.ledger import award_count, is_shown, preaggregate_awards
from prizeledger.operators.ordering import ranks, top, top_n_per_group
from prizeledger.operators.spells import rank_by_period
from prizeledger.operators.trends import daily_handle_totals, income, payout_aggregates
from prizeledger.session import materialize, run_with_metrics, num_shuffle_partitions

DEFAULT_TOP_N = 20


def _add_share_of_max(
    ranking: DataFrame, amount_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``share_of_max`` to a ranking that has already been limited to its top rows."""
    return ranking.withColumn(
        "share_of_max",
        share_of_max(
            F.col(amount_col), F.max(amount_col).over(Window.partitionBy(*by))
        ),
    )


def top_handles(shown_awards: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` highest-paid handles, with each payout as a share of the highest."""
    handle_totals = shown_awards.groupBy("handle_norm").agg(
        F.sum("award_usd").alias("usd_amount")
    )
    ranking = top(handle_totals, n, [F.desc("usd_amount"), "handle_norm"])
    return _add_share_of_max(
        ranking.select("position", *handle_totals.columns), "usd_amount"
    )


def top_earners(
    shown_awards: DataFrame,
    by: str | Sequence[str],
    n: int = DEFAULT_TOP_N,
    period: str | None = None,
) -> DataFrame:
    """Return :func:`top_handles` for every value of ``by``, such as ``month`` or ``year``, or for one ``period``."""
    by = [by] if isinstance(by, str) else by
    filtered_awards = (
        shown_awards if period is None else shown_awards.where(F.col(by[-1]) == period)
    )
    handle_totals = filtered_awards.groupBy(*by, "handle_norm").agg(
        F.sum("award_usd").alias("usd_amount")
    )
    ranking = top_n_per_group(
        handle_totals, n, by, [F.desc("usd_amount"), "handle_norm"]
    )
    return _add_share_of_max(
        ranking.select(*by, "position", "handle_norm", "usd_amount"), "usd_amount", by
    )


def top_contests(
    valid_awards: DataFrame, contests: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``n`` shown contests with the highest payout, with their distinct handle counts."""
    contest_totals = valid_awards.groupBy("contest").agg(
        F.sum("award_usd").alias("total_payout_usd"),
        F.count_distinct("handle_norm").alias("unique_handles"),
    )
    enriched_totals = contest_totals.join(contests.where(is_shown()), "contest").select(
        "contest",
        "contest_title",
        "contest_sponsor",
        "total_payout_usd",
        "unique_handles",
    )
    ranking = top(enriched_totals, n, [F.desc("total_payout_usd"), "contest"])
    return _add_share_of_max(
        ranking.select("position", *enriched_totals.columns), "total_payout_usd"
    )


def top_handles_all_time(valid_awards: DataFrame, n: int = 25) -> DataFrame:
    """Return the top ``n`` handles by payout rounded to cents, with their award and contest counts."""
    handle_totals = valid_awards.groupBy("handle_norm").agg(
        round_to_cents(F.sum("award_usd")).alias("payout_usd"),
        award_count(valid_awards).alias("findings_count"),
        F.count_distinct("contest").alias("contests_count"),
    )
    return top(handle_totals, n, [F.desc("payout_usd"), "handle_norm"]).select(
        "position", *handle_totals.columns
    )


def top_sponsors(joined_awards: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` sponsors by payout rounded to cents. Contests without a sponsor count as ``Unknown``."""
    sponsor_totals = joined_awards.groupBy(
        sponsor_name("contest_sponsor").alias("sponsor")
    ).agg(*payout_aggregates(joined_awards))
    return top(sponsor_totals, n, [F.desc("payout_usd"), "sponsor"]).select(
        "position", *sponsor_totals.columns
    )


def latest_month_top(dated_awards: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` highest-paid handles of the latest month that has awards.

    Sorting by month first finds that month and its top handles in a single pass.
    """
    ranking = top(
        income(dated_awards, "month"),
        n,
        [F.desc("month"), F.desc("award_usd"), "handle_norm"],
    )
    return (
        ranking.withColumn("latest", F.max("month").over(Window.partitionBy()))
        .where(F.col("month") == F.col("latest"))
        .select("position", "handle_norm", "month", "award_usd")
    )


def payout_concentration(
    valid_awards: DataFrame, top_k_values: Sequence[int] = (10, 25)
) -> DataFrame:
    """Return, for each ``k`` in ``top_k_values``, the share of all payouts that went to the top ``k`` handles."""
    handle_totals = valid_awards.groupBy("handle_norm").agg(
        F.sum("award_usd").alias("usd")
    )
    ranking = top(handle_totals, max(top_k_values), [F.desc("usd")])

    def sum_top_k(k: int) -> Column:
        payout = total(F.when(F.col("position") <= k, round_to_cents("usd")))
        return F.struct(F.lit(k).alias("top_k"), payout.alias("top_usd"))

    divisor = F.when(F.col("total_usd") != 0, F.col("total_usd")).otherwise(1)
    return (
        ranking.agg(F.array(*map(sum_top_k, top_k_values)).alias("groups"))
        .select(F.inline("groups"))
        .withColumn(
            "total_usd", handle_totals.agg(round_to_cents(total("usd"))).scalar()
        )
        .withColumn("share_pct", percent(F.col("top_usd"), divisor))
    )


def period_leaderboards(
    eligible_awards: DataFrame, trailing_days: Sequence[int] = (90, 365)
) -> DataFrame:
    """Build full leaderboards for each year and each trailing period ending on the latest start date. Ties share a rank."""
    start_date = F.col("start_date")
    latest_date = F.col("latest")

    def build_timeframe(
        name: Column, period_start: Column, period_end: Column
    ) -> Column:
        return F.struct(
            name.alias("timeframe"),
            period_start.alias("period_start"),
            period_end.alias("period_end"),
        )

    timeframes = F.array(
        build_timeframe(
            year_label(start_date),
            F.trunc(start_date, "year"),
            F.make_date(F.year(start_date), F.lit(12), F.lit(31)),
        ),
        *[
            build_timeframe(
                F.lit(f"last_{days}_days"),
                F.date_sub(latest_date, days - 1),
                latest_date,
            )
            for days in trailing_days
        ],
    )
    period_totals = (
        daily_handle_totals(eligible_awards)
        .select("*", F.inline(timeframes))
        .where(start_date.between(F.col("period_start"), F.col("period_end")))
        .groupBy("timeframe", "period_start", "period_end", "handle_norm")
        .agg(
            round_to_cents(F.sum("award_usd")).alias("prize_money_usd"),
            F.sum("awards").alias("total_reports"),
        )
    )
    return ranks(
        period_totals, "prize_money_usd", "handle_norm", by=["timeframe"]
    ).withColumnRenamed("rank", "place")


def leaderboard_history(eligible_awards: DataFrame) -> DataFrame:
    """Return the all-time leaderboard as of each month that has awards, with each handle's best rank so far.

    A handle is listed from its first month onwards, even when inactive. Ties share a rank. Per-handle windows
    are bounded by the number of months. Each running total is ranked across the cluster as a single row covering
    its validity interval, and is exploded into one row per month only after the last shuffle.
    """
    monthly_totals, metrics = run_with_metrics(
        preaggregate_awards(eligible_awards, "handle", "month"),
        materialize,
        months=F.collect_set("month"),
    )
    month_labels = sorted(metrics["months"] or ())
    months = F.lit(month_labels).cast("array<string>")
    handle_window = Window.partitionBy("handle").orderBy("first")
    running_totals = monthly_totals.withColumn(
        "first", F.array_position(months, F.col("month")).cast("int")
    ).select(
        "handle",
        "first",
        F.coalesce(
            F.lead("first").over(handle_window) - 1, F.lit(len(month_labels))
        ).alias("last"),
        round_to_cents(F.sum("award_usd").over(handle_window)).alias("prize_money_usd"),
        F.sum("awards").over(handle_window).alias("total_reports"),
    )
    intervals, metrics = run_with_metrics(
        running_totals, materialize, lines=F.sum(F.col("last") - F.col("first") + 1)
    )
    num_partitions = num_shuffle_partitions(
        eligible_awards.sparkSession, metrics["lines"]
    )
    return (
        rank_by_period(intervals, "prize_money_usd", "handle", num_partitions)
        .repartition(num_partitions, "handle")
        .withColumn(
            "best_before",
            F.min(F.array_min("ranks")).over(
                handle_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("*", F.posexplode("ranks").alias("idle", "place"))
        .select(
            F.element_at(months, F.col("first") + F.col("idle")).alias("month"),
            "handle",
            "prize_money_usd",
            "total_reports",
            "place",
            F.least(
                "best_before", F.array_min(F.slice("ranks", 1, F.col("idle") + 1))
            ).alias("best_place"),
        )
    )
