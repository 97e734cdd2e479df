"""Bucketed storage layout for snapshot tables, enabling shuffle-free joins and data skipping.

Contests and findings are co-bucketed by contest, so Spark can use a bucketed join and prune a contest lookup to a
single bucket. A contest that would overflow a bucket is a *hot* key: its rows go to a separate partition directory,
split across many files that can be read in parallel. Every file is sorted and has many row groups, so lookups on
other columns can skip most row groups using min/max statistics, dictionaries and Bloom filters.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prizeledger.functions.numbers import ceil_div
from prizeledger.functions.sql import quoted
from prizeledger.schemas import empty_dataframe
from prizeledger.session import hadoop_path, materialize
from prizeledger.sources.versions import Version

# Config key and default for the target maximum number of findings per bucket.
BUCKET_ROWS_SETTING = "spark.prizeledger.bucketRows"
DEFAULT_BUCKET_ROWS = 8_000_000

# Smaller tables get up to one bucket per core, provided each bucket has at least this many rows.
_MIN_BUCKET_ROWS = 30_000

# Matches Spark's default bucket limit.
_MAX_BUCKETS = 100_000

_ROW_GROUPS_PER_FILE = 32
_MIN_ROW_GROUP_ROWS = 1_000

_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    **{
        f"parquet.bloom.filter.enabled#{column}": "true"
        for column in ("contest", "handle", "handle_norm")
    },
}

_BUCKETS = "buckets"


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec: the bucket ``count``, average ``rows`` per bucket, and file count for each ``hot`` contest."""

    count: int
    rows: int
    hot: DataFrame

    @classmethod
    def fitting(cls, findings_df: DataFrame, rows: int) -> "Buckets":
        """Compute the bucketing spec for findings with a ``contest`` column, given their row count ``rows``."""
        spark = findings_df.sparkSession
        usable_cores = min(
            spark.sparkContext.defaultParallelism, rows // _MIN_BUCKET_ROWS
        )
        num_buckets = min(
            max(1, usable_cores, math.ceil(rows / get_max_bucket_rows(spark))),
            _MAX_BUCKETS,
        )
        avg_rows = max(1, math.ceil(rows / num_buckets))
        hot_keys_df = (
            findings_df.groupBy("contest").count().where(F.col("count") > avg_rows)
        )
        # Size files at a quarter of a bucket so they are distributed evenly across write tasks.
        num_files = ceil_div(4 * F.col("count"), avg_rows)
        return cls(
            num_buckets,
            avg_rows,
            materialize(
                hot_keys_df.select(
                    F.col("contest").alias("hot_contest"), num_files.alias("files")
                )
            ),
        )

    def dealt(self, rows: DataFrame, key: str, sort_columns: list[str]) -> DataFrame:
        """Repartition to one task per bucket, salting hot contests with a hash of ``sort_columns``."""
        # Safe to broadcast: there are always fewer hot contests than buckets.
        joined_df = rows.join(
            F.broadcast(self.hot), F.col(key) == F.col("hot_contest"), "left"
        )
        # Other contests are unsalted, so partitioning matches the bucket hash and each bucket becomes one file.
        salted_key = F.concat_ws("/", key, F.pmod(F.xxhash64(*sort_columns), "files"))
        return joined_df.repartition(self.count, salted_key).select(
            *rows.columns, F.col("files").isNotNull().alias("hot")
        )

    def write(
        self,
        version: Version,
        table: str,
        rows: DataFrame,
        key: str,
        sort_columns: list[str],
    ) -> None:
        """Write a table bucketed by the contest column ``key``, with each file sorted by ``sort_columns``."""
        partitioned_df = self.dealt(rows, key, sort_columns)
        writer = partitioned_df.write.options(
            path=_absolute_path(version.spark, version.path(table)),
            **parquet_options(self.rows),
        )
        with _temp_table_name(version.spark) as temp_table:
            writer.format("parquet").partitionBy("hot").bucketBy(
                self.count, key
            ).sortBy(*sort_columns).saveAsTable(temp_table)
        version.write_note(f"{table}_{_BUCKETS}", {"key": key, "count": self.count})


def get_max_bucket_rows(spark: SparkSession) -> int:
    """Return the session's target maximum number of rows per bucket."""
    return int(spark.conf.get(BUCKET_ROWS_SETTING, None) or DEFAULT_BUCKET_ROWS)


def parquet_options(rows_per_file: int = DEFAULT_BUCKET_ROWS) -> dict[str, str]:
    """Return Parquet write options that enable row group skipping for files with ``rows_per_file`` rows."""
    rows_per_group = max(rows_per_file // _ROW_GROUPS_PER_FILE, _MIN_ROW_GROUP_ROWS)
    size_options = {
        "parquet.block.row.count.limit": str(rows_per_group),
        "parquet.bloom.filter.max.bytes": str(4 * rows_per_group),
    }
    return _BLOOM_FILTER_OPTIONS | size_options


def read_bucketed_and_hot_rows(
    version: Version, table: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read a table's bucketed rows and hot contest rows as separate DataFrames."""
    spark = version.spark
    bucket_spec = version.read_note(f"{table}_{_BUCKETS}")
    bucketed_df = hot_df = empty_dataframe(spark, schema)
    if _path_exists(spark, partition_dir := f"{version.path(table)}/hot=false"):
        with _temp_table_name(spark) as temp_table:
            location = quoted(_absolute_path(spark, partition_dir))
            spark.sql(
                f"CREATE TABLE {temp_table} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({bucket_spec['key']}) INTO {bucket_spec['count']} BUCKETS LOCATION {location}"
            )
            bucketed_df = spark.table(temp_table)
    if _path_exists(spark, partition_dir := f"{version.path(table)}/hot=true"):
        hot_df = spark.read.schema(schema).parquet(partition_dir)
    return bucketed_df, hot_df


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps the data files.
    """
    table_name = f"prizeledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _absolute_path(spark: SparkSession, location: str) -> str:
    """Fully qualify ``location``, since the catalog resolves relative paths against the warehouse directory."""
    fs, path = hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def _path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = hadoop_path(spark, location)
    return fs.exists(path)
