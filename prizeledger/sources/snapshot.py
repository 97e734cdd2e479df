"""Read a snapshot, either as published by a full refresh or with incremental updates from the feeds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from prizeledger.functions.sql import register_functions
from prizeledger.operators.enrichment import DEFAULT_REPO_HOME
from prizeledger.operators.ledger import BucketedLedger, Ledger
from prizeledger.schemas import IMPORT_COUNTS_SCHEMA, SNAPSHOT_SCHEMAS
from prizeledger.sources.buckets import read_bucketed_and_hot_rows
from prizeledger.sources.live_tables import LiveTables
from prizeledger.sources.versions import NotPublishedError, Version, versions

# The cleaned tables, bucketed by contest.
BASE_TABLES = ("contests", "findings")

# Name of the metadata file in which each step of a live snapshot records its published base version.
STARTED_FROM = "started_from"


@dataclass(frozen=True)
class Snapshot:
    """The five tables of one refresh. An open snapshot is isolated from later refreshes and micro-batches."""

    version: Version

    @staticmethod
    def open(spark: SparkSession, root: "Snapshot | str") -> "Snapshot":
        """Open the latest committed snapshot at ``root``; raises ``NotPublishedError`` if there is none.

        This is the latest refresh plus all feed micro-batches merged into it since. An already open snapshot
        is returned unchanged, so every job accepts either a path or a snapshot.
        """
        if isinstance(root, Snapshot):
            return root
        published = next(map(Snapshot, versions(spark, root)), None)
        live = LiveState.latest(spark, published.live_root if published else root)
        if not (live or published):
            raise NotPublishedError(f"Nothing has been published at {root}.")
        return live or published

    @property
    def published(self) -> "Snapshot":
        """The snapshot as of its full refresh, without incremental updates."""
        return self

    @property
    def live_root(self) -> str:
        """Root path of the streaming job's tables for this snapshot. The next refresh supersedes them too."""
        return self.published.version.path("live")

    def table(self, name: str) -> DataFrame:
        """Read ``contests``, ``findings``, ``contest_results``, ``leaderboard_snapshots`` or ``import_meta``."""
        if name in BASE_TABLES:
            bucketed_df, hot_df = read_bucketed_and_hot_rows(
                self.version, name, SNAPSHOT_SCHEMAS[name]
            )
            return bucketed_df.union(hot_df)
        return self.version.read(name, SNAPSHOT_SCHEMAS[name])

    def meta(self) -> dict[str, str]:
        """Collect the small ``import_meta`` table into a dict."""
        return dict(self.table("import_meta").collect())

    def import_counts(self) -> DataFrame:
        """Return the refresh's counts of rows read, stored and dropped per export, with the drop reasons."""
        return self.published.version.read("import_counts", IMPORT_COUNTS_SCHEMA)

    def ledger(self, repo_home: str = DEFAULT_REPO_HOME) -> Ledger:
        """Build a ledger from the cleaned tables, using the stored ``id`` as ``row_no``."""
        contests, findings = (
            read_bucketed_and_hot_rows(self.version, name, SNAPSHOT_SCHEMAS[name])
            for name in BASE_TABLES
        )
        return BucketedLedger.of(
            *[_build_ledger(*tables, repo_home) for tables in zip(contests, findings)]
        )

    def register_views(self, prefix: str = "") -> None:
        """Register each table as a temp view, with an optional ``prefix`` to avoid name collisions."""
        for name in SNAPSHOT_SCHEMAS:
            self.table(name).createOrReplaceTempView(prefix + name)

    def open_to_sql(self, prefix: str = "", repo_home: str = DEFAULT_REPO_HOME) -> None:
        """Register the table views, the library's SQL functions, and a view per award set, such as ``kept_awards``."""
        self.register_views(prefix)
        register_functions(self.version.spark, repo_home)
        ledger = self.ledger(repo_home)
        eligible = ledger.eligible(int(self.meta()["min_year"]))
        award_sets = dict(
            kept=ledger.kept,
            joined=ledger.joined,
            dated=ledger.dated,
            eligible=eligible,
            shown=ledger.shown,
        )
        for name, awards in award_sets.items():
            awards.createOrReplaceTempView(f"{prefix}{name}_awards")


@dataclass(frozen=True)
class LiveState(Snapshot):
    """A snapshot with feed micro-batches applied. The schemas are the same, but only exported findings have ids."""

    tables: LiveTables

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "LiveState | None":
        """Return the state as of the last step committed by the job at ``root``, or ``None`` if there is none."""
        tables = LiveTables(spark, root)
        return next(
            (cls(step, tables) for step in versions(spark, tables.steps_root)), None
        )

    @property
    def published(self) -> Snapshot:
        return Snapshot(
            Version(
                self.version.spark, **self.version.read_note(STARTED_FROM), full=True
            )
        )

    def table(self, name: str) -> DataFrame:
        live_df = self.tables.table(name, self.version)
        return (
            self.published.table(name).union(live_df) if name == "findings" else live_df
        )

    def ledger(self, repo_home: str = DEFAULT_REPO_HOME) -> Ledger:
        live_ledger = _build_ledger(
            *[self.tables.table(name, self.version) for name in BASE_TABLES], repo_home
        )
        return self.published.ledger(repo_home).extended(live_ledger)


def _build_ledger(contests: DataFrame, findings: DataFrame, repo_home: str) -> Ledger:
    return Ledger.from_clean(
        contests, findings.withColumnRenamed("id", "row_no"), repo_home
    )
