import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from prizeledger.plans.catalog import all_queries
from prizeledger.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, numbered, collect_sorted_rows, write_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # Fixed so it is the same on every machine, and chosen so the test keys "ann" and "bob" hash to different buckets.
    "spark.prizeledger.keyBuckets": "7",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Thousands of short jobs run faster with only the C1 JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Hadoop spawns a process for each local file it creates or renames. These settings reduce those file operations.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            returncode=2,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample dataset with about 28,000 findings."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a dataset large enough to evaluate every model."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def expect(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., None]:
    """Return a helper asserting that a query over small ``tables`` returns exactly ``rows``, given in sorted order."""

    def assert_query_result(
        query: str, rows: list[tuple], arguments: tuple = (), **tables: list[dict]
    ) -> None:
        tables = {
            name: numbered(records) if name.endswith("findings") else records
            for name, records in tables.items()
        }
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), **tables)
        assert_same_rows(
            collect_sorted_rows(all_queries()[query](spark, data_dir, *arguments)), rows
        )

    return assert_query_result
