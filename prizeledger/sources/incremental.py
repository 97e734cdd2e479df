"""Incrementally updated Parquet tables.

Each step is committed as a numbered version. Writes are idempotent per step number, so replayed
micro-batches and restarted jobs are safe. A table supports only one writer at a time.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prizeledger.operators.joins import split_by_bloom_filter, union_by_name
from prizeledger.schemas import INT, LONG, conform_to_schema, layout, empty_dataframe
from prizeledger.session import hadoop_path, materialize, run_with_metrics
from prizeledger.sources.versions import Version, next_version_number, publish, versions

# Config key for the bucket count of a new keyed table. Defaults to one bucket per cluster core.
BUCKETS_SETTING = "spark.prizeledger.keyBuckets"

# Target bucket size. A table that exceeds it is rebucketed the next time a step rewrites every bucket anyway.
BUCKET_BYTES = 128 << 20

# Above this average file size, a step shuffles only the rows that may match its keys. Otherwise it shuffles
# whole buckets, which compacts their small files.
LARGE_FILE_BYTES = 1 << 20

_ROWS_TABLE = "rows"
_LATEST_STEPS_TABLE = "latest_steps"
_PARTITION_SCHEMA = layout(step=LONG, bucket=INT)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table."""

    spark: SparkSession
    root: str
    schema: StructType

    def append(self, step: int, rows: DataFrame) -> DataFrame:
        """Append ``rows`` unless the step is already committed, and return the rows stored for that step."""
        committed = next(
            (
                version
                for version in versions(self.spark, self.root)
                if version.number == step
            ),
            None,
        )
        if committed is None:
            with publish(self.spark, self.root, step, full=False) as committed:
                committed.write(_ROWS_TABLE, conform_to_schema(rows, self.schema))
        return committed.read(_ROWS_TABLE, self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the rows of all committed steps, or only of those ``before`` the given step."""
        return _read_steps(
            self.spark, self.schema, _list_steps(self.spark, self.root, before)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A table with a unique, non-null key that supports inserts, updates and deletes.

    Rows are hash-bucketed on the first key column, or on the SQL expression ``bucket_by`` over that column.
    Writes are copy-on-write: a step rewrites the affected buckets into its own directory and records the latest
    step of every bucket. Reads are a plain scan of those partitions, and older steps stay available for time travel.
    In a large table, rows unaffected by a step are copied to the new files without a shuffle.
    ``options`` are passed to the Parquet writer.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: Sequence[str]
    bucket_by: str | None = None
    options: Mapping[str, str] | None = None

    def next_step(self) -> int:
        """Return the number of the next step to commit."""
        return next_version_number(self.spark, self.root)

    def upsert(self, step: int, changes: DataFrame) -> None:
        """Upsert one row per key, unless the step is already committed. A true ``deleted`` column deletes the key."""
        prior_steps = _list_steps(self.spark, self.root)
        if prior_steps and step <= prior_steps[0].number:
            return
        deleted = (
            F.col("deleted")
            if "deleted" in changes.columns
            else F.lit(False).alias("deleted")
        )
        changes = changes.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema], deleted
        )
        changes, affected_buckets = self._located(changes, prior_steps)
        self._write(
            step,
            prior_steps,
            affected_buckets,
            changes.select(*self.key),
            changes.where("NOT deleted"),
        )

    def replace(self, step: int, groups: DataFrame, rows: DataFrame) -> None:
        """Overwrite the given ``groups`` with ``rows``, unless the step is already committed.

        A group is a value of the first key column. Every row must belong to one of the given groups.
        """
        prior_steps = _list_steps(self.spark, self.root)
        if prior_steps and step <= prior_steps[0].number:
            return
        groups, affected_buckets = self._located(
            conform_to_schema(groups, StructType([self.schema[self.key[0]]])),
            prior_steps,
        )
        self._write(
            step,
            prior_steps,
            affected_buckets,
            groups,
            conform_to_schema(rows, self.schema),
        )

    def add(
        self, step: int, increments: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Add ``increments`` to a table of running totals, where every non-key column is a sum."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        totals = (
            union_by_name(self.read(increments), increments)
            .groupBy(*self.key)
            .agg(*sum_exprs)
        )
        self.upsert(
            step,
            totals if delete_if is None else totals.withColumn("deleted", delete_if),
        )

    def read(
        self, keys: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a step. ``keys`` filters on a full key or key prefix."""
        steps = _list_steps(self.spark, self.root, before)
        if not steps:
            return empty_dataframe(self.spark, self.schema)
        latest = steps[0].read_note(_LATEST_STEPS_TABLE)
        if keys is None:
            return self._stored(steps, latest, set(range(len(latest))))
        keys = conform_to_schema(
            keys,
            StructType(
                [self.schema[name] for name in self.key if name in keys.columns]
            ),
        )
        (buckets,) = keys.agg(F.collect_set(self._bucket(len(latest)))).first()
        rows = self._stored(steps, latest, set(buckets))
        if _has_large_files(_steps_for_buckets(steps, latest, set(buckets))):
            rows, _ = split_by_bloom_filter(rows, keys, self.key[0])
        return rows.join(keys, keys.columns, "left_semi").select(*self.schema.names)

    def _located(
        self, keys: DataFrame, prior_steps: Sequence[Version]
    ) -> tuple[DataFrame, set[int]]:
        """Return ``keys`` and the existing buckets they hash to. ``keys`` is materialized unless the table is new."""
        if not prior_steps:
            return keys, set()
        bucket = self._bucket(len(prior_steps[0].read_note(_LATEST_STEPS_TABLE)))
        keys, metrics = run_with_metrics(
            keys, materialize, buckets=F.collect_set(bucket)
        )
        return keys, set(metrics["buckets"] or ())

    def _write(
        self,
        step: int,
        prior_steps: Sequence[Version],
        affected_buckets: set[int],
        delete_keys: DataFrame,
        new_rows: DataFrame,
    ) -> None:
        """Rewrite ``affected_buckets``, removing rows that match ``delete_keys`` and inserting ``new_rows``."""
        shuffle_dfs, passthrough_dfs = [new_rows], []
        if prior_steps:
            latest = prior_steps[0].read_note(_LATEST_STEPS_TABLE)
            existing_df = self._stored(prior_steps, latest, affected_buckets)
            if len(affected_buckets) == len(latest) and (
                required_buckets := _count_filled_buckets(prior_steps)
            ) > len(latest):
                # Rebucketing needs a full shuffle, so at least double the bucket count to keep it rare.
                num_buckets = max(required_buckets, 2 * len(latest))
                latest, affected_buckets = [step] * num_buckets, set(range(num_buckets))
            elif _has_large_files(
                _steps_for_buckets(prior_steps, latest, affected_buckets)
            ):
                existing_df, *passthrough_dfs = split_by_bloom_filter(
                    existing_df, delete_keys, self.key[0]
                )
            shuffle_dfs.append(
                existing_df.join(delete_keys, delete_keys.columns, "left_anti")
            )
        else:
            num_buckets = int(
                self.spark.conf.get(BUCKETS_SETTING, None)
                or self.spark.sparkContext.defaultParallelism
            )
            latest, affected_buckets = [step] * num_buckets, set(range(num_buckets))

        def add_partition_columns(rows: DataFrame) -> DataFrame:
            return rows.select(
                *self.schema.names,
                F.lit(step).alias("step"),
                self._bucket(len(latest)).alias("bucket"),
            )

        bucketed_df = union_by_name(
            add_partition_columns(union_by_name(*shuffle_dfs)).hint(
                "rebalance", "bucket"
            ),
            *map(add_partition_columns, passthrough_dfs),
        )
        sorted_df = bucketed_df.sortWithinPartitions(
            *_PARTITION_SCHEMA.names, *self.key
        )
        with publish(
            self.spark, self.root, step, full=len(affected_buckets) == len(latest)
        ) as version:
            version.write(
                _ROWS_TABLE, sorted_df, _PARTITION_SCHEMA.names, **self.options or {}
            )
            version.write_note(
                _LATEST_STEPS_TABLE,
                [
                    step if bucket in affected_buckets else prior_step
                    for bucket, prior_step in enumerate(latest)
                ],
            )

    def _bucket(self, buckets: int) -> Column:
        # Shuffles use a different hash function, so a bucket's rows still spread across all shuffle partitions.
        return F.pmod(
            F.xxhash64(F.expr(self.bucket_by or self.key[0])), F.lit(buckets)
        ).cast("int")

    def _stored(
        self, steps: Sequence[Version], latest: Sequence[int], buckets: set[int]
    ) -> DataFrame:
        """Read the current rows of ``buckets``. Partition pruning skips the other buckets in the scanned steps."""
        rows = _read_steps(
            self.spark,
            StructType([*self.schema, *_PARTITION_SCHEMA]),
            _steps_for_buckets(steps, latest, buckets),
        )
        partition_ids = [latest[bucket] * len(latest) + bucket for bucket in buckets]
        return rows.where(
            (F.col("step") * len(latest) + F.col("bucket")).isin(partition_ids)
        ).drop(*_PARTITION_SCHEMA.names)


def _list_steps(
    spark: SparkSession, root: str, before: int | None = None
) -> list[Version]:
    return [
        step for step in versions(spark, root) if before is None or step.number < before
    ]


def _steps_for_buckets(
    steps: Sequence[Version], latest: Sequence[int], buckets: set[int]
) -> list[Version]:
    step_numbers = {latest[bucket] for bucket in buckets}
    return [step for step in steps if step.number in step_numbers]


def _has_large_files(steps: Sequence[Version]) -> bool:
    locations = [hadoop_path(step.spark, step.path(_ROWS_TABLE)) for step in steps]
    summaries = [fs.getContentSummary(path) for fs, path in locations]
    return sum(summary.getLength() for summary in summaries) > LARGE_FILE_BYTES * sum(
        summary.getFileCount() for summary in summaries
    )


def _count_filled_buckets(steps: Sequence[Version]) -> int:
    """Return the number of :data:`BUCKET_BYTES`-sized buckets needed to hold the table's last full rewrite."""
    last_full_step = next(step for step in steps if step.full)
    fs, path = hadoop_path(last_full_step.spark, last_full_step.path(_ROWS_TABLE))
    return math.ceil(fs.getContentSummary(path).getLength() / BUCKET_BYTES)


def _read_steps(
    spark: SparkSession, schema: StructType, steps: Sequence[Version]
) -> DataFrame:
    if not steps:
        return empty_dataframe(spark, schema)
    # This option lets a single scan read partitions from multiple base paths.
    reader = spark.read.schema(schema).option("ignoreInvalidPartitionPaths", True)
    return reader.parquet(*[step.path(_ROWS_TABLE) for step in steps])
