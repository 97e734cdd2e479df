"""Publish the all-time leaderboard as of each month end, a history that full refreshes do not retain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizeledger.operators.ledger import DEFAULT_MIN_YEAR
from prizeledger.operators.rankings import leaderboard_history
from prizeledger.session import scoped_partition_sizing
from prizeledger.sources.snapshot import Snapshot
from prizeledger.sources.versions import publish

HISTORY_TABLE = "leaderboard_history"


def publish_history(
    spark: SparkSession,
    snapshot: Snapshot | str,
    history_root: str,
    min_year: int = DEFAULT_MIN_YEAR,
) -> DataFrame:
    """Rebuild the leaderboard history at ``history_root`` from a snapshot and return the published table."""
    ledger = Snapshot.open(spark, snapshot).ledger()
    # Pack month and place into a single long, which Spark can sort without comparing rows.
    sort_key = F.shiftleft(F.replace("month", F.lit("-")).cast("long"), 40) + F.col(
        "place"
    )
    with scoped_partition_sizing(spark, ledger.kept.count()), publish(
        spark, history_root
    ) as version:
        history_df = leaderboard_history(ledger.eligible(min_year))
        version.write(HISTORY_TABLE, history_df.sortWithinPartitions(sort_key))
    return version.read(HISTORY_TABLE, history_df.schema)
