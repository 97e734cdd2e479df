"""Immutable, versioned output. Updates publish a new version and never modify or delete files.

A job writes its tables to a new directory, then commits by creating an empty marker file next to
it. Readers see only committed directories. As a result, a version's tables appear atomically, a
failed job leaves no visible output, and queries still reading the previous version are unaffected.
The protocol does not rely on atomic renames, which object stores lack.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prizeledger.session import hadoop_path, run_concurrently

_COMPLETION_MARKER = ".complete"
_VERSION_DIR_PATTERN = r"(\d{12})-(full|changes)-[0-9a-f]{32}"


class NotPublishedError(FileNotFoundError):
    """Raised when a location has no committed version."""


@dataclass(frozen=True)
class Version:
    """A write-once directory of tables. A ``full`` version does not depend on earlier versions."""

    spark: SparkSession
    folder: str
    number: int
    full: bool

    def path(self, table: str) -> str:
        """Return the path of a table in this version."""
        return f"{self.folder}/{table}"

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write a table as Parquet, partitioned by the ``partition_by`` columns."""
        rows.write.options(**options).parquet(
            self.path(table), partitionBy=list(partition_by) or None
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.write, table, rows) for table, rows in tables.items()],
        )

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table. Passing ``schema`` avoids opening files for schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(table))

    def write_note(self, name: str, value: object) -> None:
        """Write a small JSON metadata file next to the tables. It can be read without a Spark job."""
        fs, path = hadoop_path(self.spark, self.path(f"_{name}.json"))
        with closing(fs.create(path, False)) as stream:
            stream.write(json.dumps(value).encode())

    def read_note(self, name: str):
        """Read a metadata value written by :meth:`write_note`."""
        fs, path = hadoop_path(self.spark, self.path(f"_{name}.json"))
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())


def versions(spark: SparkSession, root: str) -> list[Version]:
    """List the committed versions under ``root``, newest first, deduplicated by version number."""
    versions_by_number = {
        version.number: version
        for version in _list_versions(spark, root, _COMPLETION_MARKER)
    }
    return list(reversed(versions_by_number.values()))


def superseded(spark: SparkSession, root: str) -> list[str]:
    """List the directories, committed or not, that are superseded by the latest full version.

    The library never deletes output. These directories and their markers are safe to remove once no query reads them.
    """
    latest_full = next(
        (version for version in versions(spark, root) if version.full), None
    )
    return [
        version.folder
        for version in _list_versions(spark, root)
        if latest_full
        and version.number <= latest_full.number
        and version != latest_full
    ]


def get_latest_version(spark: SparkSession, root: str) -> Version:
    """Return the latest committed version; raises :class:`NotPublishedError` if there is none."""
    committed = versions(spark, root)
    if not committed:
        raise NotPublishedError(f"Nothing has been published at {root}.")
    return committed[0]


def next_version_number(spark: SparkSession, root: str) -> int:
    """Return the latest committed version number plus one, or 0 for a new location."""
    return next((version.number + 1 for version in versions(spark, root)), 0)


@contextmanager
def publish(
    spark: SparkSession, root: str, number: int | None = None, full: bool = True
) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the ``with`` block succeeds."""
    number = next_version_number(spark, root) if number is None else number
    version = Version(
        spark,
        f"{root}/{number:012d}-{'full' if full else 'changes'}-{uuid.uuid4().hex}",
        number,
        full,
    )
    yield version
    fs, marker_path = hadoop_path(spark, version.folder + _COMPLETION_MARKER)
    fs.create(marker_path, False).close()


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string with second precision."""
    return datetime.now(UTC).isoformat(timespec="seconds")


def provenance(spark: SparkSession, **entries: object) -> DataFrame:
    """Build a ``(key, value)`` table recording when and from which inputs a version was generated."""
    entries = {"generated_at_utc": utc_now(), **entries}
    metadata_map = F.create_map(
        *[F.lit(str(part)) for entry in entries.items() for part in entry]
    )
    return spark.range(1, numPartitions=1).select(F.explode(metadata_map))


def _list_versions(spark: SparkSession, root: str, suffix: str = "") -> list[Version]:
    """List the versions that have an entry with ``suffix`` under ``root``, oldest first, in one directory listing."""
    fs, path = hadoop_path(spark, root)
    if not fs.exists(path):
        return []
    child_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(path)
    )
    # Fetch the paths as a single "{a,b}" string, because fetching them individually costs one JVM call each.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(child_paths)
    return [
        Version(spark, f"{root}/{name}", int(number), kind == "full")
        for name, number, kind in sorted(
            re.findall(f"/({_VERSION_DIR_PATTERN}){re.escape(suffix)}[,}}]", listing)
        )
    ]
