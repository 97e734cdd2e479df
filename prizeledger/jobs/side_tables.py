"""Auxiliary tables stored alongside a snapshot: flagged findings and daily participant sketches or exact sets."""

from pyspark.sql import DataFrame, SparkSession

from prizeledger.operators.bitmaps import ParticipantSets
from prizeledger.operators.ledger import DEFAULT_MIN_YEAR, Ledger
from prizeledger.operators.quality import flagged_findings
from prizeledger.operators.sketches import (
    daily_participant_sketches,
    estimate_participants,
)
from prizeledger.sources.versions import (
    get_latest_version,
    next_version_number,
    publish,
)

FLAGGED_FINDINGS_TABLE = "flagged_findings"
SKETCHES_TABLE = "daily_participants"


def publish_flagged_findings(
    raw_contests: DataFrame,
    raw_findings: DataFrame,
    root: str,
    min_year: int = DEFAULT_MIN_YEAR,
) -> DataFrame:
    """Write the findings that fail quality checks, with their raw values and reasons, and return the stored table."""
    flagged_df = flagged_findings(
        raw_findings, Ledger.from_raw(raw_contests, raw_findings).contests, min_year
    )
    with publish(raw_findings.sparkSession, root) as version:
        version.write(FLAGGED_FINDINGS_TABLE, flagged_df)
    return version.read(FLAGGED_FINDINGS_TABLE, flagged_df.schema)


def publish_participant_sketches(ledger: Ledger, root: str) -> None:
    """Write one sketch of the handles in ``ledger.shown`` per start date."""
    with publish(ledger.kept.sparkSession, root) as version:
        version.write(SKETCHES_TABLE, daily_participant_sketches(ledger.shown))


def estimate_participants_from_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the participant count for each period from the stored sketches, without scanning the awards."""
    return estimate_participants(get_latest_version(spark, root).read(SKETCHES_TABLE))


def publish_participant_sets(
    awards: DataFrame, root: str, extend: bool = False
) -> ParticipantSets:
    """Write the exact set of handles per start date in ``awards`` and return the stored sets.

    With ``extend``, the handles are merged into the existing sets at ``root``, so only new awards need to be read.
    Merging never removes a handle, so withdrawals or revised start dates require a full refresh from all awards.
    """
    spark = awards.sparkSession
    sets = ParticipantSets.of(
        awards,
        (
            read_participant_sets(spark, root)
            if extend and next_version_number(spark, root)
            else None
        ),
    )
    with publish(spark, root) as version:
        version.write_all(
            {
                "handles": sets.handles,
                "days": sets.days.sortWithinPartitions("start_date"),
            }
        )
    return read_participant_sets(spark, root)


def read_participant_sets(spark: SparkSession, root: str) -> ParticipantSets:
    """Read the latest participant sets, which give counts for any period without scanning the awards."""
    version = get_latest_version(spark, root)
    return ParticipantSets(version.read("handles"), version.read("days"))
