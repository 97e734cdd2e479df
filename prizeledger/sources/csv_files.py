"""Readers and writers for CSV files with a header row, in the dialect defined by :mod:`csv_syntax`.

Spark's built-in reader either treats every line break as a record boundary or cannot split the file, and it alters
some values. Files are therefore read as text lines in parallel, and :mod:`csv_blocks` assembles them into records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prizeledger.functions.evaluation import with_pushdown_barrier
from prizeledger.schemas import (
    CONTEST_COLUMNS,
    CONTEST_HEADERS,
    FINDING_HEADERS,
    RAW_FINDINGS_SCHEMA,
    conform_to_schema,
)
from prizeledger.sources import csv_syntax
from prizeledger.sources.csv_blocks import (
    BLOCK,
    MAX_RECORD_BYTES,
    RUN_COLUMN,
    IndexedCsvFiles,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

FILE_ORDER = [*BLOCK, "place"]


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header per partition to a new directory. File name order preserves the sort order."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    headers: Sequence[str],
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read CSV files or directories into one string column per entry in ``headers``, with lowercase names.

    Each file is parsed using its own header. Missing columns and missing or empty fields are null; unknown columns,
    extra fields and empty lines are ignored. A byte-order mark is dropped, and invalid UTF-8 bytes are replaced
    with U+FFFD. The result also includes the :data:`FILE_ORDER` columns.

    Records are never truncated: the read fails if a multiline record exceeds ``max_record_bytes``.
    """
    return _parse_values(IndexedCsvFiles(spark, paths, max_record_bytes), headers)


def write_export(raw: DataFrame, path: str) -> None:
    """Write a raw table as a CSV export, restoring the source's header casing."""
    write_csv(
        raw.withColumnsRenamed(
            {header.lower(): header for header in CONTEST_HEADERS + FINDING_HEADERS}
        ),
        path,
    )


def read_contest_export(spark: SparkSession, path: str) -> DataFrame:
    """Read raw contests by header name."""
    return read_csv(spark, path, CONTEST_HEADERS).select(*CONTEST_COLUMNS)


def read_finding_export(spark: SparkSession, path: str) -> DataFrame:
    """Read raw findings by header name. If no file has a ``row_no`` column, rows are numbered in file order."""
    return FindingExport(spark, path).select(*RAW_FINDINGS_SCHEMA.names)


class FindingExport:
    """A findings export that supports repeated reads of different columns after a single boundary pass."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = IndexedCsvFiles(spark, path)
        self._has_row_no = self._files.any_header_has("row_no")

    def select(self, *columns: str) -> DataFrame:
        """Read a subset of the :func:`read_finding_export` columns, parsing only up to the last field needed."""
        headers = [header for header in FINDING_HEADERS if header.lower() in columns]
        export_df = _parse_values(self._files, ["row_no", *headers], RUN_COLUMN)
        if self._has_row_no:
            invalid_row_no_error = F.raise_error("The export has an unreadable row_no.")
            export_df = export_df.withColumn(
                "row_no",
                F.coalesce(F.col("row_no").try_cast("long"), invalid_row_no_error),
            )
        else:
            export_df = self._files.numbered(export_df, "row_no")
        return conform_to_schema(
            export_df, StructType([RAW_FINDINGS_SCHEMA[name] for name in columns])
        )


def _parse_values(
    files: IndexedCsvFiles, headers: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    field_indexes = csv_syntax.header_positions(F.col("names"), headers)
    return (
        files.records(
            places=field_indexes,
            width=F.coalesce(F.array_max(field_indexes), F.lit(0)) + 1,
        )
        .withColumn(
            "record", csv_syntax.truncate_record(F.col("record"), F.col("width"))
        )
        .withColumn("cells", with_pushdown_barrier(csv_syntax.cells(F.col("record"))))
        .select(
            *FILE_ORDER, *passthrough_columns, *csv_syntax.cells_to_columns(headers)
        )
    )
