"""New payouts per sponsor, updated incrementally from both the contest feed and the award feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizeledger.functions.money import round_to_cents, total
from prizeledger.functions.text import sponsor_name
from prizeledger.operators.joins import union_by_name
from prizeledger.schemas import BOOLEAN, LONG, MONEY_SUM, TEXT, layout
from prizeledger.sources.incremental import KeyedTable
from prizeledger.streaming.both_feeds import BothFeedsJob

_SPONSOR_FIELDS = {"matched": BOOLEAN, "sponsor": TEXT}
_SUM_FIELDS = {"findings_count": LONG, "payout_usd": MONEY_SUM}
_ACCOUNTS_SCHEMA = layout(contest=TEXT, **_SPONSOR_FIELDS, **_SUM_FIELDS)
_SPONSORS_SCHEMA = layout(**_SPONSOR_FIELDS, contests_count=LONG, **_SUM_FIELDS)


class SponsorPayouts(BothFeedsJob):
    """Attributes every award to the latest sponsor of its contest.

    An award may arrive before its contest, and a contest may change sponsor. The ``accounts`` table therefore
    keeps running totals per contest, including unmatched ones, and a revision reassigns those totals to the
    new sponsor. Awards are never reprocessed.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.accounts = KeyedTable(
            spark, f"{root}/accounts", _ACCOUNTS_SCHEMA, ["contest"]
        )
        self.sponsors = KeyedTable(
            spark, f"{root}/sponsors", _SPONSORS_SCHEMA, ["sponsor", "matched"]
        )

    def seed(self, contests: DataFrame) -> None:
        """Load the initial cleaned contests before the feeds start."""
        self.revisions.seed(contests)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        awards, revised_ids = self.store_feeds(batch, batch_id)
        batch_totals = awards.groupBy("contest").agg(
            F.count("*").alias("findings_count"), total("awardusd").alias("payout_usd")
        )
        affected_ids = union_by_name(
            batch_totals.select("contest"), revised_ids.toDF("contest")
        )
        prior_totals = self.accounts.read(affected_ids, before=batch_id)
        totals = (
            union_by_name(prior_totals, batch_totals)
            .groupBy("contest")
            .agg(*[F.sum(name).alias(name) for name in _SUM_FIELDS])
        )
        self.accounts.upsert(batch_id, self._with_sponsor(totals, affected_ids))
        deltas = union_by_name(
            _signed_contributions(prior_totals, -1),
            _signed_contributions(self.accounts.read(affected_ids), 1),
        )
        self.sponsors.add(batch_id, deltas, delete_if=F.col("contests_count") == 0)

    def result(self) -> DataFrame:
        return self.sponsors.read().withColumn(
            "payout_usd", round_to_cents("payout_usd")
        )

    def _with_sponsor(self, totals: DataFrame, affected_ids: DataFrame) -> DataFrame:
        contest_sponsors = self.revisions.contests.read(
            affected_ids.toDF("contestid")
        ).select("contestid", "sponsor")
        return totals.join(
            contest_sponsors, F.col("contest") == F.col("contestid"), "left"
        ).withColumns(
            {
                "matched": F.col("contestid").isNotNull(),
                "sponsor": sponsor_name("sponsor"),
            }
        )


def _signed_contributions(contest_totals: DataFrame, sign: int) -> DataFrame:
    """Convert contest totals to signed sponsor deltas. Uses negation, since decimal multiplication loses precision."""
    signed_columns = [
        (F.col(name) if sign > 0 else -F.col(name)).alias(name) for name in _SUM_FIELDS
    ]
    return contest_totals.select(
        *_SPONSOR_FIELDS, F.lit(sign).alias("contests_count"), *signed_columns
    )
