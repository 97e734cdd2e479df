"""Leaderboard, monthly trend and career aggregates, updated incrementally from a stream of raw findings.

An award's event time is its contest's start date, however late it arrives, so these aggregates use
no watermark. Their tables store exact sums alongside the rounded ones and are the jobs' only state.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from prizeledger.functions.money import round_to_cents
from prizeledger.operators.careers import add_spans
from prizeledger.operators.cleaning import clean_findings
from prizeledger.operators.enrichment import classify_awards, enrich_contests
from prizeledger.operators.joins import union_by_name
from prizeledger.operators.ledger import DEFAULT_MIN_YEAR, Ledger
from prizeledger.operators.results import (
    SEVERITY_COUNTS,
    TOTALS_FIELDS,
    aggregate_awards,
)
from prizeledger.schemas import (
    CENTS,
    DATE,
    INT,
    LONG,
    MONEY_SUM,
    TEXT,
    conform_to_schema,
    layout,
)
from prizeledger.session import materialize
from prizeledger.sources.incremental import KeyedTable
from prizeledger.streaming.job import StreamingJob
from prizeledger.streaming.replay import replay


class RunningAggregate(StreamingJob):
    """Aggregates each batch by contest and handle, joins it to static, cleaned ``contests``, and upserts the groups.

    Pre-aggregation reduces a skewed contest to one row per handle before the join, where AQE can split it further.
    The first column of ``schema`` is the key. The table also stores the internal state columns in ``working``.
    """

    schema: StructType
    working: StructType

    def __init__(self, contests: DataFrame, root: str):
        super().__init__(contests.sparkSession, root)
        self.contests = materialize(enrich_contests(contests).drop("details"))
        self.table = self.stored(self.spark, root)

    @classmethod
    def stored(cls, spark: SparkSession, root: str) -> KeyedTable:
        """Return the job's table at ``root``, so that it can be read without running the job."""
        return KeyedTable(
            spark,
            f"{root}/table",
            StructType([*cls.schema, *cls.working]),
            cls.schema.names[:1],
        )

    @abstractmethod
    def increments(self, ledger: Ledger) -> DataFrame:
        """Compute a batch's increments per group. The ledger's awards are the batch's pre-aggregated totals."""

    @abstractmethod
    def merged(
        self, existing: DataFrame, increments: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge ``increments`` into the ``existing`` rows and return the updated rows of the affected groups."""

    def ledger_of(self, batch: DataFrame) -> Ledger:
        """Build a ledger from the contests and a batch of raw findings, aggregated by contest and handle."""
        batch_totals = aggregate_awards(classify_awards(clean_findings(batch)))
        return Ledger(
            self.contests, batch_totals.withColumn("handle_norm", F.lower("handle"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id >= self.table.next_step():
            increments = materialize(self.increments(self.ledger_of(batch)))
            self.table.upsert(
                batch_id, self.merged(self.table.read(increments), increments, batch_id)
            )

    def result(self) -> DataFrame:
        return conform_to_schema(self.table.read(), self.schema)

    def backfill(self, raw_findings: DataFrame) -> None:
        """Replay a table of findings in ``row_no`` order."""
        replay(self.start, [raw_findings], "row_no")


def _sum_by(
    df: DataFrame, group_columns: list[str], sum_columns: list[str]
) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )


class RunningLeaderboard(RunningAggregate):
    """All-time payout and counts per case-sensitive handle."""

    schema = layout(
        handle=TEXT,
        handle_norm=TEXT,
        prize_money_usd=CENTS,
        total_reports=LONG,
        **dict.fromkeys(SEVERITY_COUNTS, LONG),
    )
    working = layout(award_usd=MONEY_SUM)

    def __init__(
        self, contests: DataFrame, root: str, min_year: int = DEFAULT_MIN_YEAR
    ):
        super().__init__(contests, root)
        self.min_year = min_year

    def increments(self, ledger: Ledger) -> DataFrame:
        return _sum_by(ledger.eligible(self.min_year), ["handle"], list(TOTALS_FIELDS))

    def merged(
        self, existing: DataFrame, increments: DataFrame, batch_id: int
    ) -> DataFrame:
        return _sum_by(
            union_by_name(existing, increments), ["handle"], list(TOTALS_FIELDS)
        ).withColumns(
            {
                "handle_norm": F.lower("handle"),
                "prize_money_usd": round_to_cents("award_usd"),
            }
        )


class RunningMonthlyTrend(RunningAggregate):
    """Payout, award count and exact distinct handle count per month.

    A second table tracks the handles seen in each month, so that only new handles increment the month's count.
    """

    schema = layout(
        month=TEXT, payout_usd=CENTS, findings_count=LONG, unique_handles=LONG
    )
    working = layout(award_usd=MONEY_SUM)

    def __init__(self, contests: DataFrame, root: str):
        super().__init__(contests, root)
        members_schema = layout(handle_norm=TEXT, month=TEXT)
        self.members = KeyedTable(
            self.spark, f"{root}/members", members_schema, members_schema.names
        )

    def increments(self, ledger: Ledger) -> DataFrame:
        dated_awards = ledger.dated.withColumnRenamed("total_reports", "findings_count")
        return _sum_by(dated_awards, self.members.key, ["award_usd", "findings_count"])

    def merged(
        self, existing: DataFrame, increments: DataFrame, batch_id: int
    ) -> DataFrame:
        existing_members = self.members.read(increments, before=batch_id)
        new_members = increments.select(*self.members.key).join(
            existing_members, self.members.key, "left_anti"
        )
        self.members.upsert(batch_id, new_members)
        combined = union_by_name(
            existing, increments, new_members.withColumn("unique_handles", F.lit(1))
        )
        monthly_totals = _sum_by(
            combined, ["month"], ["award_usd", "findings_count", "unique_handles"]
        )
        return monthly_totals.withColumn("payout_usd", round_to_cents("award_usd"))


class RunningCareers(RunningAggregate):
    """Career span, active months, payout and buckets per handle. State per handle grows only with distinct months."""

    schema = layout(
        handle_norm=TEXT,
        first_month=TEXT,
        last_month=TEXT,
        span_months=INT,
        active_months=INT,
        total_payout_usd=MONEY_SUM,
        span_bucket=TEXT,
        payout_bucket=TEXT,
    )
    working = layout(months=ArrayType(DATE))

    def increments(self, ledger: Ledger) -> DataFrame:
        return ledger.shown.groupBy("handle_norm").agg(
            F.sum("award_usd").alias("total_payout_usd"),
            F.collect_set(F.trunc("start_date", "month")).alias("months"),
        )

    def merged(
        self, existing: DataFrame, increments: DataFrame, batch_id: int
    ) -> DataFrame:
        months = F.array_distinct(F.flatten(F.collect_list("months")))
        careers = (
            union_by_name(existing, increments)
            .groupBy("handle_norm")
            .agg(
                F.sum("total_payout_usd").alias("total_payout_usd"),
                months.alias("months"),
                F.array_size(months).alias("active_months"),
                F.array_min(months).alias("first_contest"),
                F.array_max(months).alias("last_contest"),
            )
        )
        return add_spans(careers)
