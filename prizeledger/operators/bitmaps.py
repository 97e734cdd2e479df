"""Exact distinct participant counts for any period, computed from daily bitmaps of handles.

Distinct counts are not additive, but bitmaps can be merged. Each handle gets a dense id, and each day stores its ids
in bitmap buckets (``piece``) of 32,768 bits. A period's count comes from a bitwise OR over its days, per bucket, so
awards are never rescanned and no task has to hold a full set in memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.money import total
from prizeledger.functions.times import (
    explode_periods,
    month_index_to_label,
    month_index,
)
from prizeledger.operators.enrichment import add_periods
from prizeledger.operators.ordering import add_positions
from prizeledger.operators.trends import add_share_of_peak
from prizeledger.session import materialize

TRAILING_DAYS = (30, 90, 365)


@dataclass(frozen=True)
class ParticipantSets:
    """Daily participant bitmaps.

    ``handles`` maps each ``handle_norm`` to a dense id. ``days`` has one ``bitmap`` per ``start_date`` and ``piece``.
    """

    handles: DataFrame
    days: DataFrame

    @classmethod
    def of(
        cls, awards_df: DataFrame, existing: "ParticipantSets | None" = None
    ) -> "ParticipantSets":
        """Build bitmaps from dated awards and merge them with any ``existing`` ones. The merge is idempotent.

        Existing handles keep their ids. New ids are assigned in first-seen order, so older days span few buckets.
        """
        activity_df = materialize(
            awards_df.select("handle_norm", "start_date").dropna().distinct()
        )
        new_handles_df = activity_df.groupBy("handle_norm").agg(
            F.min("start_date").alias("first_day")
        )
        id_offset = 0
        if existing:
            new_handles_df = new_handles_df.join(
                existing.handles, "handle_norm", "left_anti"
            )
            id_offset = existing.handles.count()
        numbered_df = add_positions(new_handles_df, ["first_day", "handle_norm"])
        handles_df = numbered_df.select(
            "handle_norm", (F.col("position") + id_offset).alias("number")
        )
        handles_df = existing.handles.union(handles_df) if existing else handles_df
        # Each handle has at most one row per day, so skew in this join is bounded by the number of days.
        days_df = (
            activity_df.join(handles_df, "handle_norm")
            .groupBy("start_date", F.bitmap_bucket_number("number").alias("piece"))
            .agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")
            )
        )
        return cls(
            handles_df,
            (
                _union_bitmaps(existing.days.union(days_df), "start_date")
                if existing
                else days_df
            ),
        )

    def per_period(self, ascending: bool = False) -> DataFrame:
        """Count participants per week, month and year. Matches ``trends.period_participants`` on the same awards."""
        days_df = add_periods(
            self.days.withColumn("contest_start", F.col("start_date"))
        )
        periods_df = days_df.select(
            explode_periods("week", "month", "year"), "piece", "bitmap"
        )
        return add_share_of_peak(
            _count_participants(periods_df, "grain", "period"), ascending
        )

    def between(self, first_day: date, last_day: date) -> DataFrame:
        """Return one row with the ``participants`` count for contests starting in the inclusive date range."""
        return _count_participants(
            self.days.where(
                F.col("start_date").between(first_day.isoformat(), last_day.isoformat())
            )
        )

    def trailing(self, window_days: Sequence[int] = TRAILING_DAYS) -> DataFrame:
        """Count ``participants`` in trailing windows of ``days`` at each ``month`` end, through the latest month.

        Empty windows are omitted. Each day is exploded only to the few month ends whose window contains it.
        """
        start_date = F.col("start_date")
        latest_month = self.days.agg(F.max(month_index(start_date))).scalar()
        # A day drops out of the window on start_date + days, so it last counts at the end of the month before that.
        last_month = F.least(
            month_index(F.date_add(start_date, "days")) - 1, F.col("latest")
        )
        windows_df = (
            self.days.withColumn("latest", latest_month)
            .withColumn("days", F.explode(F.lit(list(window_days))))
            .where(last_month >= month_index(start_date))
            .withColumn(
                "month_index",
                F.explode(F.sequence(month_index(start_date), last_month)),
            )
        )
        return _count_participants(
            windows_df.withColumn("month", month_index_to_label(F.col("month_index"))),
            "month",
            "days",
        )


def _union_bitmaps(bitmaps_df: DataFrame, *group_cols: str) -> DataFrame:
    return bitmaps_df.groupBy(*group_cols, "piece").agg(
        F.bitmap_or_agg("bitmap").alias("bitmap")
    )


def _count_participants(bitmaps_df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        _union_bitmaps(bitmaps_df, *group_cols)
        .groupBy(*group_cols)
        .agg(total(F.bitmap_count("bitmap")).alias("participants"))
    )
