"""Monthly participant acquisition, retention and churn, and overlap between contests.

A handle is active in the start month of each of its contests. Awards are first aggregated to one
row per handle and month, so every window partition here is bounded by the number of months or dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prizeledger.functions.money import round_to_cents
from prizeledger.functions.numbers import percent
from prizeledger.functions.times import month_index_to_label
from prizeledger.operators.joins import lookup
from prizeledger.session import materialize

# Blocks of 2**0 to 2**21 days can cover any range of dates between the years 1 and 9999.
_MAX_BLOCK_LEVEL = 21


def _active_months(dated_awards: DataFrame) -> DataFrame:
    """Return one row per handle and active month, with its ``usd``, ``cohort`` and preceding ``gap`` of inactive months."""
    handle_window = Window.partitionBy("handle_norm").orderBy("month_index")
    return (
        dated_awards.groupBy("handle_norm", "month_index")
        .agg(F.sum("award_usd").alias("usd"))
        .withColumns(
            {
                "cohort": F.first("month_index").over(handle_window),
                "gap": F.col("month_index")
                - F.lag("month_index").over(handle_window)
                - 1,
            }
        )
    )


def cohort_retention(dated_awards: DataFrame) -> DataFrame:
    """Compute active handles, retention and payouts for each monthly cohort, by months since first activity."""
    cohort_stats = (
        _active_months(dated_awards)
        .groupBy(
            "cohort", (F.col("month_index") - F.col("cohort")).alias("months_since")
        )
        .agg(
            F.count("*").alias("active_handles"),
            round_to_cents(F.sum("usd")).alias("payout_usd"),
        )
        .withColumn(
            "cohort_size", F.max("active_handles").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_stats.select(
        month_index_to_label(F.col("cohort")).alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_handles",
        percent(F.col("active_handles"), F.col("cohort_size")).alias("retention_pct"),
        "payout_usd",
    )


def monthly_participant_flow(dated_awards: DataFrame) -> DataFrame:
    """Count the active, new, retained, returned and lapsed handles in every calendar month."""
    month, gap = F.col("month_index"), F.col("gap")
    count_exprs = {
        "active_handles": F.count("*"),
        "new_handles": F.count_if(gap.isNull()),
        "retained_handles": F.count_if(gap == 0),
        "returned_handles": F.count_if(gap > 0),
    }
    month_window = Window.orderBy("month_index")
    monthly_counts = (
        _active_months(dated_awards)
        .groupBy("month_index")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .withColumn(
            "idle_until", F.coalesce(F.lead(month).over(month_window) - 1, month)
        )
        .withColumn("covered", F.explode(F.sequence(month, "idle_until")))
        .select(
            F.col("covered").alias("month_index"),
            *[
                F.when(F.col("covered") == month, F.col(name)).otherwise(0).alias(name)
                for name in count_exprs
            ],
        )
    )
    lapsed_count = F.lag("active_handles", default=0).over(month_window) - F.col(
        "retained_handles"
    )
    return monthly_counts.select(
        month_index_to_label(month).alias("month"),
        *count_exprs,
        lapsed_count.alias("lapsed_handles"),
    )


def activity_streaks(dated_awards: DataFrame) -> DataFrame:
    """Return each handle's number of streaks of consecutive active months, its longest streak and its longest gap."""
    month, gap = F.col("month_index"), F.col("gap")
    is_streak_start = gap.isNull() | (gap > 0)
    streak_start = F.max(F.when(is_streak_start, month)).over(
        Window.partitionBy("handle_norm").orderBy("month_index")
    )
    longest_then_earliest = F.struct(F.col("length"), -month)
    streaks = (
        _active_months(dated_awards)
        .withColumn("length", month - streak_start + 1)
        .groupBy("handle_norm")
        .agg(
            F.count_if(is_streak_start).cast("int").alias("streaks"),
            F.max("length").alias("longest_months"),
            F.max_by(month, longest_then_earliest).alias("last"),
            F.coalesce(F.max(gap), F.lit(0)).alias("longest_gap_months"),
        )
    )
    return streaks.select(
        "handle_norm",
        "streaks",
        "longest_months",
        month_index_to_label(F.col("last") - F.col("longest_months") + 1).alias(
            "longest_from"
        ),
        month_index_to_label(F.col("last")).alias("longest_to"),
        "longest_gap_months",
    )


def count_concurrent_contests(
    valid_awards: DataFrame, contests: DataFrame
) -> DataFrame:
    """Return each contest's total and peak number of overlapping contests, along with its turnout.

    To avoid a self-join on contests, both metrics are derived from a table of cumulative counts with
    at most one row per date.
    """
    intervals = materialize(
        contests.select("contest", "start_date", "end_date").withColumns(
            {
                "first_day": F.unix_date("start_date"),
                "last_day": F.unix_date("end_date"),
            }
        )
    ).where(F.col("last_day") >= F.col("first_day"))
    cumulative_counts = _cumulative_contest_counts(intervals)
    started_counts = cumulative_counts.select(F.col("day").alias("last_day"), "started")
    ended_counts = cumulative_counts.select(
        F.col("day").alias("first_day"), "ended_before"
    )
    peaks = _peak_concurrency(
        intervals.select("first_day", "last_day").distinct(), cumulative_counts
    )
    overlap_stats = lookup(
        lookup(peaks, started_counts, "last_day"), ended_counts, "first_day"
    )
    turnout = valid_awards.groupBy("contest").agg(
        F.count_distinct("handle_norm").alias("unique_handles")
    )
    return (
        lookup(intervals, overlap_stats, ["first_day", "last_day"])
        .join(turnout, "contest", "left")
        .select(
            F.col("contest").alias("contestid"),
            "start_date",
            "end_date",
            (F.col("started") - F.col("ended_before") - 1).alias("rivals"),
            (F.col("peak") - 1).alias("peak_rivals"),
            F.coalesce("unique_handles", F.lit(0)).alias("unique_handles"),
        )
    )


def _cumulative_contest_counts(intervals: DataFrame) -> DataFrame:
    """For each start or end day, count the contests ``started`` on or before it and those ``ended_before`` it."""
    daily_events = (
        intervals.unpivot([], ["first_day", "last_day"], "event", "day")
        .groupBy("day")
        .agg(
            F.count_if(F.col("event") == "first_day").alias("starts"),
            F.count_if(F.col("event") == "last_day").alias("ends"),
        )
    )
    cumulative_window = Window.orderBy("day")
    return daily_events.select(
        "day",
        F.sum("starts").over(cumulative_window).alias("started"),
        (F.sum("ends").over(cumulative_window) - F.col("ends")).alias("ended_before"),
    )


def _peak_concurrency(intervals: DataFrame, cumulative_counts: DataFrame) -> DataFrame:
    """Return the maximum number of contests running on any one day of each interval.

    Daily counts are pre-aggregated into aligned blocks of 1, 2, 4, ... days, as in a segment tree. An interval is
    covered by the outermost blocks of each size that fit inside it, so even one spanning centuries needs few lookups.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(_MAX_BLOCK_LEVEL)))

    def get_block_index(day: Column) -> Column:
        return F.call_function("shiftright", day, F.col("level"))

    block_peaks = (
        cumulative_counts.withColumn("level", level)
        .groupBy("level", get_block_index(F.col("day")).alias("block"))
        .agg(F.max(F.col("started") - F.col("ended_before")).alias("peak"))
    )
    first_block = get_block_index(F.col("first_day") - 1) + 1
    last_block = get_block_index(F.col("last_day") + 1) - 1
    covering_blocks = (
        intervals.withColumn("level", level)
        .where(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
    )
    return (
        lookup(covering_blocks, block_peaks, ["level", "block"])
        .groupBy(*intervals.columns)
        .agg(F.max("peak").alias("peak"))
    )
