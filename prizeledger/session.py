"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Thread-local property that holds the active `scratch_space` directory. Child threads inherit it.
_SCRATCH_PROPERTY = "prizeledger.scratch"

# Static configs that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds artifacts to its session, so sessions and streams can share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# The JVM and Python worker each hold several copies of an Arrow batch, so the default size uses a lot of memory.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(7 << 20)}

# Defaults that apply unless already set by the cluster or spark-submit.
SQL_DEFAULTS = {"spark.sql.session.timeZone": "UTC", **ARROW_BATCH_SETTINGS}

# Sorting or aggregating this many narrow rows takes a few hundred megabytes per task.
ROWS_PER_TASK = 1_000_000

_MAX_PARTITIONS = 20_000
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

Result = TypeVar("Result")


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default configs; ``overrides`` take precedence.

    Any other session also works, provided adaptive query execution (AQE) is enabled to handle skewed joins.
    """
    builder = SparkSession.builder.appName("prizeledger").config(
        map={**STARTUP_SETTINGS, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory configured in ``spark.checkpoint.dir``, which must be accessible to all executors.

    Only local sessions may leave it unset; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="prizeledger-"))
    return shared_dir or sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so they survive executor loss.

    Unlike a checkpoint, Parquet supports column pruning and has accurate size statistics, which let Spark
    choose a broadcast join before it shuffles the other side.
    """
    return _stored(rows, _new_table_path(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete any intermediate tables it materialized."""
    path = _new_table_path(spark)
    with scratch_space(spark):
        return _stored(build(), path)


def _new_table_path(spark: SparkSession) -> str:
    scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    return (
        f"{scratch_dir}/table-{uuid.uuid4().hex}"
        if scratch_dir
        else new_work_dir(spark, "table")
    )


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Result], **metrics: Column
) -> tuple[Result, dict]:
    """Run ``action`` on ``rows`` and collect small aggregate ``metrics`` without an extra scan.

    Metrics are 0 for empty input. They are exact only if there is no shuffle between ``rows`` and the action's
    output, because a retried task upstream of a shuffle would be counted twice.
    """
    observation = Observation()
    result = action(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    # Spark reports no metrics if it determines up front that the input is empty.
    observed = observation.get if observation._jo.getRow().length() else {}
    return result, {name: observed.get(name) or 0 for name in metrics}


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`materialize` output within a ``with`` block to a new directory that is deleted on exit."""
    sc = spark.sparkContext
    scratch_dir = new_work_dir(spark, "scratch")
    previous_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)
        fs, path = hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for ``location``. Works with any storage that Spark can write to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage in an iterative computation. Spark can clean up the checkpoint once it is unreferenced."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Set SQL configs within a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def num_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Return the session's shuffle partition count, increased if it is too low for the row count ``rows``."""
    return max(
        int(spark.conf.get(PARTITIONS_SETTING)),
        min(math.ceil(rows / ROWS_PER_TASK), _MAX_PARTITIONS),
    )


def scoped_partition_sizing(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Within a ``with`` block, size shuffle and scan partitions for the row count ``rows`` to avoid spilling.

    AQE coalesces small partitions, but never splits oversized ones in an aggregation or sort.
    This is a no-op if the session already has enough partitions.
    """
    required_partitions = num_shuffle_partitions(spark, rows)
    if required_partitions <= int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get(PARTITIONS_SETTING)
    ):
        return settings(spark, {})
    split_size = spark.conf.get(_MAX_PARTITION_BYTES_SETTING, None) or "32m"
    return settings(
        spark,
        {
            _INITIAL_PARTITIONS_SETTING: str(required_partitions),
            _MAX_PARTITION_BYTES_SETTING: split_size,
        },
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave executors idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
