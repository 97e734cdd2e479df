"""The contests and awards of one export, and the five award datasets that analyses start from.

Similar metrics differ between the report, the leaderboard and the dashboard because each
applies different filters:

* kept: every finding that has a contest and a handle, including orphans
* joined: kept, and the contest exists in the contests table
* dated: joined, and the contest has a parseable start time
* eligible: dated, and the contest starts in the minimum year or later
* shown: dated, and the contest has a title, a sponsor and a repository
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.money import total
from prizeledger.operators.cleaning import (
    clean_contests,
    clean_findings,
    require_unique_contests,
)
from prizeledger.operators.enrichment import (
    DEFAULT_REPO_HOME,
    classify_awards,
    enrich_contests,
)
from prizeledger.operators.joins import lookup, split_by_bloom_filter

DEFAULT_MIN_YEAR = 2020

Transform = Callable[[DataFrame], DataFrame]


def is_dated() -> Column:
    """Return whether a contest has a parseable start time."""
    return F.col("contest_start").isNotNull()


def is_eligible(min_year: int = DEFAULT_MIN_YEAR) -> Column:
    """Return whether a contest counts towards the stored results and leaderboard, or null if it is undated."""
    return F.year("contest_start") >= min_year


def is_complete() -> Column:
    """Return whether a contest has a title, a sponsor and a repository."""
    return (
        F.col("contest_title").isNotNull()
        & F.col("contest_sponsor").isNotNull()
        & F.col("repo").isNotNull()
    )


def is_shown() -> Column:
    """Return whether a contest is shown on the dashboard."""
    return is_dated() & is_complete()


def join_contests(
    df: DataFrame, contests_df: DataFrame, how: str = "inner", scope: Sequence[str] = ()
) -> DataFrame:
    """Join awards or award aggregates to enriched contests. ``scope`` adds join keys that keep exports separate."""
    return lookup(df, contests_df, [*scope, "contest"], how)


def award_count(df: DataFrame) -> Column:
    """Return an aggregate that counts awards, summing the ``awards`` column if ``df`` is pre-aggregated."""
    return total("awards") if "awards" in df.columns else F.count("*")


def preaggregate_awards(awards_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return total ``award_usd`` and the ``awards`` count per group, for queries that only sum and count awards."""
    return awards_df.groupBy(*group_cols).agg(
        F.sum("award_usd").alias("award_usd"), award_count(awards_df).alias("awards")
    )


@dataclass(frozen=True)
class Ledger:
    """Enriched ``contests`` and classified ``kept`` awards. The awards may be streaming or aggregated per contest."""

    contests: DataFrame
    kept: DataFrame

    @classmethod
    def from_clean(
        cls,
        contests_df: DataFrame,
        findings_df: DataFrame,
        repo_home: str = DEFAULT_REPO_HOME,
    ) -> "Ledger":
        """Build a ledger from already cleaned tables, such as those of a snapshot."""
        return cls(
            enrich_contests(contests_df, repo_home), classify_awards(findings_df)
        )

    @classmethod
    def from_raw(
        cls,
        contests_df: DataFrame,
        findings_df: DataFrame,
        repo_home: str = DEFAULT_REPO_HOME,
    ) -> "Ledger":
        """Build a ledger from the two raw exports. Fails fast on duplicate contest ids."""
        return cls.from_clean(
            require_unique_contests(clean_contests(contests_df)),
            clean_findings(findings_df),
            repo_home,
        )

    @property
    def joined(self) -> DataFrame:
        """Awards inner-joined to their contests."""
        return join_contests(self.kept, self.contests)

    @property
    def dated(self) -> DataFrame:
        """Joined awards whose contest has a parseable start time."""
        return self.joined.where(is_dated())

    @property
    def shown(self) -> DataFrame:
        """Awards shown on the dashboard."""
        return self.joined.where(is_shown())

    def eligible(self, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
        """Return the awards that count towards the stored results and leaderboard."""
        return self.joined.where(is_eligible(min_year))

    def summed(self, aggregate: Transform) -> DataFrame:
        """Apply ``aggregate`` to the kept awards. Its grouping keys must include ``contest``."""
        return aggregate(self.kept)

    def summed_and_joined(
        self,
        aggregate: Transform,
        transform_contests: Transform,
        scope: Sequence[str] = (),
    ) -> DataFrame:
        """Inner-join the :meth:`summed` awards to the contests returned by ``transform_contests``."""
        return join_contests(
            self.summed(aggregate), transform_contests(self.contests), scope=scope
        )


@dataclass(frozen=True)
class BucketedLedger(Ledger):
    """A ledger in two parts: identically ``bucketed`` contests and awards, and the few ``hot`` (skewed) contests."""

    bucketed: Ledger
    hot: Ledger

    @classmethod
    def of(cls, bucketed: Ledger, hot: Ledger) -> "BucketedLedger":
        """Union the two parts. No contest may have rows in both."""
        return cls(
            bucketed.contests.union(hot.contests),
            bucketed.kept.union(hot.kept),
            bucketed,
            hot,
        )

    @property
    def joined(self) -> DataFrame:
        """Awards joined to contests with a shuffle-free bucketed join. Hot contests stay spread across many tasks."""
        return self.hot.joined.unionByName(
            self.bucketed.kept.join(self.bucketed.contests, "contest")
        )

    def summed(self, aggregate: Transform) -> DataFrame:
        """Aggregate each bucket locally. Only the partial aggregates of hot contests are shuffled."""
        return self.hot.summed(aggregate).unionByName(self.bucketed.summed(aggregate))

    def summed_and_joined(
        self,
        aggregate: Transform,
        transform_contests: Transform,
        scope: Sequence[str] = (),
    ) -> DataFrame:
        """Scan, aggregate and join each bucket in a single task."""
        bucketed_df = self.bucketed.summed(aggregate).join(
            transform_contests(self.bucketed.contests), [*scope, "contest"]
        )
        return self.hot.summed_and_joined(
            aggregate, transform_contests, scope
        ).unionByName(bucketed_df)

    def extended(self, increment: Ledger) -> "ExtendedLedger":
        """Return a ledger with the awards of ``increment`` appended and its contests replacing the current ones."""
        unbucketed_df = self.hot.kept.union(increment.kept)
        return ExtendedLedger(
            increment.contests,
            self.bucketed.kept.union(unbucketed_df),
            self.bucketed.kept,
            unbucketed_df,
        )


@dataclass(frozen=True)
class ExtendedLedger(Ledger):
    """A ledger with mostly ``bucketed`` awards. Its contests and the remaining ``loose`` awards are unbucketed."""

    bucketed: DataFrame
    loose: DataFrame

    @property
    def joined(self) -> DataFrame:
        """Awards joined to contests. Contests are distributed to the buckets, so bucketed awards are not shuffled."""
        return join_contests(self.loose, self.contests).unionByName(
            self.bucketed.join(self.contests, "contest")
        )

    def summed(self, aggregate: Transform) -> DataFrame:
        """Aggregate the awards, avoiding a shuffle for contests whose awards are all bucketed."""
        return self._regrouped().summed(aggregate)

    def summed_and_joined(
        self,
        aggregate: Transform,
        transform_contests: Transform,
        scope: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate and join the awards, without shuffling those of contests whose awards are all bucketed."""
        return self._regrouped().summed_and_joined(aggregate, transform_contests, scope)

    def _regrouped(self) -> BucketedLedger:
        """Return an equivalent ledger that treats every contest with unbucketed awards as hot."""
        maybe_matched_df, unmatched_df = split_by_bloom_filter(
            self.bucketed, self.loose, "contest"
        )
        parts = Ledger(self.contests, unmatched_df), Ledger(
            self.contests, maybe_matched_df.union(self.loose)
        )
        return BucketedLedger(self.contests, self.kept, *parts)
