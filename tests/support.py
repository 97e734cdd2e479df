"""Helpers for building small tables and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prizeledger import schemas
from prizeledger.operators.ledger import Ledger
from prizeledger.plans.catalog import with_shared_ctes
from prizeledger.session import settings
from prizeledger.sources.tables import RAW_TABLES, table_path

Rows = Iterable[Mapping[str, object]]


def make_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def contest(
    contestid: str | None, start_time: str | None = "2024-01-01", **overrides: object
) -> dict:
    """Build a raw contest row. The defaults make it visible on the dashboard."""
    defaults = {
        "title": f"Contest {contestid}",
        "sponsor": "Acme",
        "repo": f"https://example.org/x/{contestid}",
    }
    return {"contestid": contestid, "start_time": start_time, **defaults, **overrides}


def award(
    contest: str,
    handle: str,
    usd: object = 1,
    finding: str | None = "H-01",
    **overrides: object,
) -> dict:
    """Build a raw finding row."""
    return {
        "contest": contest,
        "handle": handle,
        "finding": finding,
        "awardusd": str(usd),
        **overrides,
    }


def numbered(findings: Rows) -> list[dict]:
    return [{"row_no": row_no, **row} for row_no, row in enumerate(findings, 1)]


def make_raw_export(
    spark: SparkSession, contests: Rows, findings: Rows
) -> tuple[DataFrame, DataFrame]:
    return frame(spark, schemas.CONTESTS_SCHEMA, contests), frame(
        spark, schemas.RAW_FINDINGS_SCHEMA, numbered(findings)
    )


def ledger_of(spark: SparkSession, contests: Rows, findings: Rows) -> Ledger:
    return Ledger.from_raw(*make_raw_export(spark, contests, findings))


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all raw tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in RAW_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def to_csv_bytes(headers: tuple[str, ...], rows: list[dict]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [headers, *[[row.get(header.lower()) for header in headers] for row in rows]]
    )
    return buffer.getvalue().encode()


def parse_reference_csv(payload: bytes | None, headers: Sequence[str]) -> list[tuple]:
    """Parse a CSV payload using Python's ``csv`` module as the reference implementation."""
    text = (payload or b"").decode("utf-8-sig", errors="replace")
    column_names, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    padded_rows = [
        dict(zip(column_names, record + [""] * len(column_names))) for record in records
    ]
    return [tuple(row.get(header) or None for header in headers) for row in padded_rows]


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    if isinstance(table, DataFrame):
        table = table.select(*columns or "*").toArrow()
    return list(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by exact (non-float) values first and floats last."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(
            enumerate(row), key=lambda field: isinstance(field[1], float)
        )
        return [(index, value is not None, value) for index, value in floats_last]

    return sorted(collect_rows(table, *columns), key=sort_key)


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def query_reference_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return collect_rows(run_duckdb(data_dir, with_shared_ctes(statement)))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in order, with a small tolerance for floats."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-14)
        return left == right

    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a query and count the rows read by its scans. The query must not contain a shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a query with AQE and auto-broadcast joins disabled, and count the shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(df.sparkSession, conf_overrides):
        replanned_df = df.select("*")
        replanned_df.collect()
    return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def final_adaptive_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return physical_plan(df).split("\n+- == Initial Plan ==")[0]
