"""Full refresh job that builds a five-table snapshot from the contest and finding exports."""

import json
import logging
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from prizeledger.functions.money import total
from prizeledger.functions.text import cleaned, is_filled
from prizeledger.operators import results
from prizeledger.operators.cleaning import (
    clean_contests,
    clean_findings,
    has_contest_and_handle,
    require_unique_contests,
)
from prizeledger.operators.enrichment import DEFAULT_REPO_HOME
from prizeledger.operators.joins import union_by_name
from prizeledger.operators.key_ranks import KeyRanks
from prizeledger.operators.ledger import DEFAULT_MIN_YEAR, Ledger
from prizeledger.schemas import (
    IMPORT_COUNTS_SCHEMA,
    MONEY_SUM,
    RAW_FINDINGS_SCHEMA,
    SNAPSHOT_SCHEMAS,
    YEAR_PARTITION_FIELDS,
    conform_to_schema,
)
from prizeledger.session import (
    materialize,
    run_with_metrics,
    run_concurrently,
    scratch_space,
    scoped_partition_sizing,
)
from prizeledger.sources.buckets import Buckets, parquet_options
from prizeledger.sources.csv_files import FindingExport, read_contest_export
from prizeledger.sources.snapshot import Snapshot
from prizeledger.sources.versions import Version, provenance, publish

log = logging.getLogger(__name__)

DEFAULT_SOURCE = "official contest site exports"

AGGREGATE_TABLES = ("contest_results", "leaderboard_snapshots")

# Contest id column used as the bucketing key of each bucketed table.
_CONTEST_KEYS = {"contests": "contestid", "findings": "contest"}

# Sort order within each file. Clusters results by day, and therefore mostly by sponsor too.
_SORT_ORDERS = {
    "contests": ["contestid"],
    "findings": ["handle", "id"],
    "contest_results": ["start_date", "contest", "handle_norm"],
    "leaderboard_snapshots": ["handle_norm"],
    "import_meta": ["key"],
}

_USD_COLUMNS = {
    "findings": "awardusd",
    **dict.fromkeys(AGGREGATE_TABLES, "prize_money_usd"),
}


@dataclass(frozen=True)
class ExportSource:
    """Provenance of an export, as recorded in ``import_meta``."""

    contests_url: str
    findings_url: str
    source: str = DEFAULT_SOURCE


def sync_exports(
    spark: SparkSession,
    contests_csv: str,
    findings_csv: str,
    root: str,
    min_year: int = DEFAULT_MIN_YEAR,
    repo_home: str = DEFAULT_REPO_HOME,
) -> Snapshot:
    """Publish a snapshot at ``root`` from two CSV exports, each a file or a directory of files."""
    with scratch_space(spark):
        readers = partial(read_contest_export, spark, contests_csv), partial(
            FindingExport, spark, findings_csv
        )
        return _refresh_snapshot(
            spark,
            *readers,
            root,
            ExportSource(contests_csv, findings_csv),
            min_year,
            repo_home,
        )


def publish_snapshot(
    raw_contests: DataFrame,
    raw_findings: DataFrame,
    root: str,
    export_source: ExportSource,
    min_year: int = DEFAULT_MIN_YEAR,
    repo_home: str = DEFAULT_REPO_HOME,
    validate: Callable[[Ledger], None] | None = None,
) -> Snapshot:
    """Atomically replace the snapshot at ``root``. Readers see the old one until all five tables are written.

    A duplicate contest id fails the job before it writes anything. ``min_year`` filters only the two
    aggregate tables. ``validate`` receives the stored clean tables before the aggregates are built and can
    abort the refresh by raising. A sixth table, ``import_counts``, records how many rows were read and dropped.
    """
    readers = (lambda: raw_contests), (lambda: raw_findings)
    return _refresh_snapshot(
        raw_contests.sparkSession,
        *readers,
        root,
        export_source,
        min_year,
        repo_home,
        validate,
    )


def _refresh_snapshot(
    spark: SparkSession,
    read_contests: Callable[[], DataFrame],
    read_findings: Callable[[], DataFrame | FindingExport],
    root: str,
    export_source: ExportSource,
    min_year: int,
    repo_home: str,
    validate: Callable[[Ledger], None] | None = None,
) -> Snapshot:
    """Build and publish a snapshot, starting with a concurrent first pass over both exports.

    That pass materializes the contests and only two columns of the findings. Ids and buckets are derived from those
    columns, so the findings are written from the export to their final files without an intermediate copy.
    """
    first_pass_tasks = [
        lambda: _validate_contests(read_contests()),
        lambda: _plan_findings(read_findings()),
    ]
    (contests, contest_counts), (findings, buckets, finding_counts) = run_concurrently(
        spark, first_pass_tasks
    )
    build_import_meta = partial(
        provenance,
        spark,
        min_year=min_year,
        official_findings_url=export_source.findings_url,
        official_contests_url=export_source.contests_url,
        source=export_source.source,
    )
    import_counts_df = _build_import_counts(
        spark, contests=contest_counts, findings=finding_counts
    )
    with scoped_partition_sizing(spark, finding_counts["rows_stored"]), publish(
        spark, root
    ) as version:
        base_builders = {
            "findings": lambda: findings,
            "contests": lambda: contests,
            "import_meta": build_import_meta,
        }
        write_tables = partial(store_tables, version, buckets=buckets)
        run_concurrently(
            spark,
            [
                partial(write_tables, base_builders),
                partial(version.write, "import_counts", import_counts_df),
            ],
        )
        snapshot = Snapshot(version)
        ledger = snapshot.ledger(repo_home)
        if validate:
            validate(ledger)
        write_tables(get_aggregate_builders(ledger, min_year))
    return snapshot


def _validate_contests(raw_contests: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    contests, counts = run_with_metrics(
        raw_contests,
        lambda df: materialize(clean_contests(df)),
        **_build_count_exprs(contest="contestid"),
    )
    return require_unique_contests(contests), counts


def _plan_findings(
    raw_findings: DataFrame | FindingExport,
) -> tuple[DataFrame, Buckets, dict[str, int]]:
    """Return the lazily evaluated clean findings with ids, plus the buckets and counts derived from their keys."""
    keys_df, counts = _materialize_finding_keys(raw_findings)
    ranks, buckets, findings = run_concurrently(
        keys_df.sparkSession,
        [
            partial(
                KeyRanks.of, keys_df, "row_no", counts["last_row"] - counts["first_row"]
            ),
            partial(Buckets.fitting, keys_df, counts["rows_stored"]),
            lambda: clean_findings(raw_findings.select(*RAW_FINDINGS_SCHEMA.names)),
        ],
    )
    return ranks.numbered(findings), buckets, counts


def _materialize_finding_keys(
    raw_findings: DataFrame | FindingExport,
) -> tuple[DataFrame, dict[str, int]]:
    def materialize_keys(df: DataFrame) -> DataFrame:
        valid_df = df.where(has_contest_and_handle())
        return materialize(
            valid_df.select("row_no", cleaned(F.col("contest")).alias("contest"))
        )

    metric_exprs = _build_count_exprs(contest="contest", handle="handle") | {
        "first_row": F.min("row_no"),
        "last_row": F.max("row_no"),
    }
    return run_with_metrics(
        raw_findings.select("row_no", "contest", "handle"),
        materialize_keys,
        **metric_exprs,
    )


def _build_count_exprs(**required_columns: str) -> dict[str, Column]:
    """Build row count aggregates for a raw export. A row counts as dropped if any required column is blank."""
    is_blank = {
        label: ~is_filled(F.col(column)).eqNullSafe(True)
        for label, column in required_columns.items()
    }
    is_dropped = reduce(operator.or_, is_blank.values())
    totals = {
        "rows_read": F.count("*"),
        "rows_stored": F.count_if(~is_dropped),
        "rows_dropped": F.count_if(is_dropped),
    }
    return totals | {
        f"blank_{label}": F.count_if(condition) for label, condition in is_blank.items()
    }


def _build_import_counts(
    spark: SparkSession, **counts_by_table: dict[str, int]
) -> DataFrame:
    rows = [{"table_name": name, **counts} for name, counts in counts_by_table.items()]
    rows_array = F.from_json(F.lit(json.dumps(rows)), ArrayType(IMPORT_COUNTS_SCHEMA))
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def get_aggregate_builders(
    ledger: Ledger, min_year: int, scope: Sequence[str] = ()
) -> dict[str, Callable[[], DataFrame]]:
    """Return a function for each of the two aggregate tables that builds it and assigns its ids.

    Both share one pass over the awards, which needs no shuffle when the ledger is bucketed. For a single export,
    the contest results also avoid a shuffle by taking their ids from a bitmap.
    """
    first_row_no = F.col("first_row_no")
    totals_df = results.eligible_totals(ledger, min_year, scope)
    materialized_df, bounds = run_with_metrics(
        totals_df, materialize, least=F.min(first_row_no), greatest=F.max(first_row_no)
    )

    def build_contest_results() -> DataFrame:
        if scope:
            return results.number_by_first_award(
                results.standings(materialized_df), scope
            )
        return KeyRanks.of(
            materialized_df, "first_row_no", bounds["greatest"] - bounds["least"]
        ).numbered(results.standings(materialized_df))

    build_leaderboard = partial(
        results.number_by_first_award,
        results.leaderboard_from_totals(materialized_df, scope),
        scope,
    )
    return dict(zip(AGGREGATE_TABLES, [build_contest_results, build_leaderboard]))


def store_tables(
    version: Version,
    tables: dict[str, Callable[[], DataFrame]],
    scope: Sequence[str] = (),
    buckets: Buckets | None = None,
) -> None:
    """Build and write snapshot tables concurrently, each with the ``scope`` columns followed by its declared schema."""
    options = parquet_options(buckets.rows) if buckets else parquet_options()

    def write_table(name: str) -> None:
        df = tables[name]()
        df = conform_to_schema(
            df, StructType([*df.select(*scope).schema, *SNAPSHOT_SCHEMAS[name]])
        )
        if buckets and name in _CONTEST_KEYS:
            buckets.write(version, name, df, _CONTEST_KEYS[name], _SORT_ORDERS[name])
        else:
            partition_columns = [
                column for column in YEAR_PARTITION_FIELDS if column in df.columns
            ]
            version.write(
                name,
                df.sortWithinPartitions(
                    *partition_columns, *scope, *_SORT_ORDERS[name]
                ),
                partition_columns,
                **options,
            )
        log.info("Wrote %s", version.path(name))

    run_concurrently(version.spark, [partial(write_table, name) for name in tables])


def summarize_snapshot(snapshot: Snapshot) -> DataFrame:
    """Compute control totals per stored table: row count, max id, distinct unnormalized handles and USD total."""

    def summarize_table(name: str) -> DataFrame:
        agg_exprs = [F.lit(name).alias("table_name"), F.count("*").alias("row_count")]
        if name in _USD_COLUMNS:
            agg_exprs += [
                F.coalesce(F.max("id"), F.lit(0)).alias("max_id"),
                F.count_distinct("handle").alias("handles"),
                total(_USD_COLUMNS[name]).cast(MONEY_SUM).alias("usd_total"),
            ]
        return snapshot.table(name).agg(*agg_exprs)

    return union_by_name(*map(summarize_table, SNAPSHOT_SCHEMAS))
