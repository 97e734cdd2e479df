"""Incrementally merge a new export into the stored per-contest results, writing only changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prizeledger.operators.changes import diff_rows
from prizeledger.operators.ledger import DEFAULT_MIN_YEAR, Ledger
from prizeledger.operators.results import contest_results
from prizeledger.schemas import CONTEST_RESULTS_SCHEMA, conform_to_schema
from prizeledger.session import materialize
from prizeledger.sources.incremental import KeyedTable

_MERGE_KEY = ("contest", "handle")

# Exclude the id column: it depends on row order, which is not stable across exports.
_RESULTS_SCHEMA = StructType(
    [field for field in CONTEST_RESULTS_SCHEMA if field.name != "id"]
)


def results_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the merged results table at ``root``, keyed by contest and unnormalized handle."""
    return KeyedTable(spark, root, _RESULTS_SCHEMA, _MERGE_KEY)


def merge_results(
    ledger: Ledger, root: str, min_year: int = DEFAULT_MIN_YEAR
) -> DataFrame:
    """Update the stored results to match a full rebuild from ``ledger``; return the inserts, updates and deletes.

    The first run at a location inserts every row. The merge is idempotent: rerunning the same export is a no-op.
    """
    table = results_table(ledger.kept.sparkSession, root)
    step = table.next_step()
    rebuilt_df = conform_to_schema(
        contest_results(ledger.kept, ledger.contests, min_year), _RESULTS_SCHEMA
    )
    changes_df = materialize(diff_rows(table.read(before=step), rebuilt_df, _MERGE_KEY))
    if not changes_df.isEmpty():
        table.upsert(
            step,
            changes_df.select(
                *_MERGE_KEY, "new.*", (F.col("action") == "delete").alias("deleted")
            ),
        )
    return changes_df.select(
        *_MERGE_KEY,
        "action",
        F.col("old.prize_money_usd").alias("old_usd"),
        F.col("new.prize_money_usd").alias("new_usd"),
        F.col("old.total_reports").alias("old_reports"),
        F.col("new.total_reports").alias("new_reports"),
    )
