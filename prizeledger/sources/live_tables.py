"""Snapshot tables updated incrementally from the feeds. Only the streaming job writes them; any job may read them."""

from pyspark.sql import DataFrame, SparkSession

from prizeledger.operators import results
from prizeledger.operators.joins import union_by_name
from prizeledger.operators.results import TOTALS_FIELDS
from prizeledger.schemas import (
    AWARD_MESSAGES_SCHEMA,
    CONTEST_DETAIL_FIELDS,
    CONTESTS_SCHEMA,
    KEY_VALUES_SCHEMA,
    REVISED_CONTESTS_SCHEMA,
    SNAPSHOT_SCHEMAS,
    TEXT,
    conform_to_schema,
    layout,
    empty_dataframe,
)
from prizeledger.sources.buckets import get_max_bucket_rows, parquet_options
from prizeledger.sources.incremental import AppendTable, KeyedTable
from prizeledger.sources.versions import Version

_RESULT_KEY = ["contest", "handle"]
_HANDLE_KEY = ["handle_norm", "handle"]

# Both aggregates store `handle_norm`, because row group skipping does not work on a column derived after the scan.
_RESULTS_SCHEMA = layout(
    contest=TEXT,
    handle=TEXT,
    handle_norm=TEXT,
    **CONTEST_DETAIL_FIELDS,
    **TOTALS_FIELDS,
)
_LEADERBOARD_SCHEMA = layout(handle_norm=TEXT, handle=TEXT, **TOTALS_FIELDS)


class LiveTables:
    """Incremental tables. A step becomes visible in all of them atomically once committed under ``steps_root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.awards = AppendTable(spark, f"{root}/awards/clean", AWARD_MESSAGES_SCHEMA)
        self.contests = KeyedTable(
            spark, f"{root}/revisions/contests", REVISED_CONTESTS_SCHEMA, ["contestid"]
        )
        write_options = parquet_options(get_max_bucket_rows(spark))
        self.results = KeyedTable(
            spark,
            f"{root}/contest_results",
            _RESULTS_SCHEMA,
            _RESULT_KEY,
            options=write_options,
        )
        self.leaderboard = KeyedTable(
            spark,
            f"{root}/leaderboard",
            _LEADERBOARD_SCHEMA,
            _HANDLE_KEY,
            options=write_options,
        )
        self.steps_root = f"{root}/steps"

    def table(self, name: str, step: Version) -> DataFrame:
        """Read a snapshot table as of ``step``. ``findings`` contains only feed rows, and ``id`` is always null."""
        schema = SNAPSHOT_SCHEMAS[name]
        next_step = step.number + 1
        df = {
            "contests": lambda: conform_to_schema(
                self.contests.read(before=next_step), CONTESTS_SCHEMA
            ),
            # Feed batch n corresponds to step n + 1.
            "findings": lambda: self.awards.read(before=step.number),
            "contest_results": lambda: results.standings(
                self.results.read(before=next_step)
            ),
            "leaderboard_snapshots": lambda: results.mark_all_time(
                results.standings(self.leaderboard.read(before=next_step))
            ),
            "import_meta": lambda: step.read("import_meta", KEY_VALUES_SCHEMA),
        }[name]()
        return conform_to_schema(
            union_by_name(df, empty_dataframe(step.spark, schema)), schema
        )
