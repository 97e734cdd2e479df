"""Readers for the raw tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from prizeledger import schemas
from prizeledger.operators.cleaning import (
    clean_contests,
    clean_findings,
    require_unique_contests,
)
from prizeledger.operators.enrichment import classify_awards
from prizeledger.operators.ledger import Ledger

PRIOR_PREFIX = "prior_"
NEXT_PREFIX = "next_"

RAW_TABLES = {
    "contests": schemas.CONTESTS_SCHEMA,
    "findings": schemas.RAW_FINDINGS_SCHEMA,
    "prior_contests": schemas.CONTESTS_SCHEMA,
    "prior_findings": schemas.RAW_FINDINGS_SCHEMA,
    "next_findings": schemas.RAW_FINDINGS_SCHEMA,
    "contest_feed": schemas.CONTEST_FEED_SCHEMA,
    "finding_feed": schemas.FINDING_FEED_SCHEMA,
    "export_files": schemas.EXPORT_FILES_SCHEMA,
    "saved_filters": schemas.SAVED_FILTERS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def read_export(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Read the raw contests and findings of the current export, or of the previous one with :data:`PRIOR_PREFIX`."""
    return read_table(spark, data_dir, f"{prefix}contests"), read_table(
        spark, data_dir, f"{prefix}findings"
    )


def read_ledger(spark: SparkSession, data_dir: str, prefix: str = "") -> Ledger:
    """Load an export as a ledger. Fails on duplicate contest ids."""
    return Ledger.from_raw(*read_export(spark, data_dir, prefix))


def read_contests(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Read and clean only the contests. Fails on duplicate contest ids."""
    return require_unique_contests(
        clean_contests(read_table(spark, data_dir, f"{prefix}contests"))
    )


def read_awards(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Read only the cleaned, classified awards, for analyses that do not need contests."""
    return classify_awards(
        clean_findings(read_table(spark, data_dir, f"{prefix}findings"))
    )
