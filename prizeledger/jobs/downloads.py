"""Batch refresh of multiple downloaded exports. An invalid download never affects the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.money import round_to_cents
from prizeledger.jobs.sync import DEFAULT_SOURCE, get_aggregate_builders, store_tables
from prizeledger.operators.cleaning import (
    clean_contests,
    clean_finding_values,
    find_duplicate_contest_keys,
    has_contest_and_handle,
)
from prizeledger.operators.enrichment import DEFAULT_REPO_HOME
from prizeledger.operators.joins import lookup, union_by_name
from prizeledger.operators.ledger import (
    DEFAULT_MIN_YEAR,
    Ledger,
    is_eligible,
    join_contests,
)
from prizeledger.operators.ordering import add_positions
from prizeledger.session import materialize
from prizeledger.sources.payloads import HEADERS_BY_KIND, decode_files
from prizeledger.sources.versions import Version, publish, utc_now

_SCOPE_COLUMNS = ["download_id"]

_ROW_COUNT_TABLES = {
    "contest_rows": "contests",
    "finding_rows": "findings",
    "result_rows": "contest_results",
    "leaderboard_rows": "leaderboard_snapshots",
}


def publish_downloads(
    files_df: DataFrame,
    root: str,
    min_year: int = DEFAULT_MIN_YEAR,
    repo_home: str = DEFAULT_REPO_HOME,
) -> Version:
    """Publish the five snapshot tables for every valid download, scoped by ``download_id``.

    A sixth table, ``downloads``, records each download's status and control totals. A download is
    ``incomplete`` unless it has a fetched file of each kind, and ``refused`` if it has duplicate contest ids.
    """
    fetched_df = files_df.where(
        F.col("kind").isin(*HEADERS_BY_KIND) & F.col("payload").isNotNull()
    )
    contests_df = materialize(clean_contests(decode_files(fetched_df, "contests")))
    statuses_df = materialize(_compute_download_statuses(files_df, contests_df))
    valid_df = statuses_df.where(F.col("status") == "published")
    valid_files_df = lookup(fetched_df, valid_df, _SCOPE_COLUMNS, "left_semi")

    def build_findings() -> DataFrame:
        records_df = decode_files(valid_files_df, "findings").where(
            has_contest_and_handle()
        )
        numbered_df = add_positions(
            records_df, ["file_id", "record_no"], by=_SCOPE_COLUMNS
        ).withColumnRenamed("position", "id")
        return clean_finding_values(numbered_df)

    def build_metadata() -> DataFrame:
        return _build_import_meta(valid_files_df, min_year)

    with publish(files_df.sparkSession, root) as version:
        base_builders = {
            "contests": lambda: lookup(
                contests_df, valid_df, _SCOPE_COLUMNS, "left_semi"
            ),
            "findings": build_findings,
        }
        store_tables(
            version, base_builders | {"import_meta": build_metadata}, _SCOPE_COLUMNS
        )
        stored_findings_df = version.read("findings").withColumnRenamed("id", "row_no")
        ledger = Ledger.from_clean(
            version.read("contests"), stored_findings_df, repo_home
        )
        store_tables(
            version,
            get_aggregate_builders(ledger, min_year, _SCOPE_COLUMNS),
            _SCOPE_COLUMNS,
        )
        version.write(
            "downloads", _compute_control_totals(statuses_df, version, ledger, min_year)
        )
    return version


def _compute_download_statuses(
    files_df: DataFrame, contests_df: DataFrame
) -> DataFrame:
    has_payload = {
        kind: F.bool_or((F.col("kind") == kind) & F.col("payload").isNotNull())
        for kind in HEADERS_BY_KIND
    }
    downloads_df = files_df.groupBy(*_SCOPE_COLUMNS).agg(
        (has_payload["contests"] & has_payload["findings"]).alias("complete")
    )
    duplicate_counts_df = (
        find_duplicate_contest_keys(contests_df, _SCOPE_COLUMNS)
        .groupBy(*_SCOPE_COLUMNS)
        .agg(F.count("*").alias("repeated_ids"))
    )
    status = (
        F.when(~F.col("complete"), "incomplete")
        .when(F.col("repeated_ids") > 0, "refused")
        .otherwise("published")
    )
    return downloads_df.join(duplicate_counts_df, _SCOPE_COLUMNS, "left").select(
        *_SCOPE_COLUMNS, status.alias("status")
    )


def _build_import_meta(files_df: DataFrame, min_year: int) -> DataFrame:
    """Build the ``import_meta`` rows. A download with several files of the same kind gets a URL entry for each."""
    common_entries = {
        "generated_at_utc": utc_now(),
        "min_year": str(min_year),
        "source": DEFAULT_SOURCE,
    }
    url_entry = [F.format_string("official_%s_url", "kind"), F.col("url")]
    metadata_map = F.create_map(
        *url_entry, *[F.lit(item) for entry in common_entries.items() for item in entry]
    )
    return files_df.select(*_SCOPE_COLUMNS, F.explode(metadata_map)).distinct()


def _compute_control_totals(
    statuses_df: DataFrame, version: Version, ledger: Ledger, min_year: int
) -> DataFrame:
    eligible_df = join_contests(
        ledger.kept,
        ledger.contests.where(is_eligible(min_year)),
        "left_semi",
        _SCOPE_COLUMNS,
    )
    scope_schema = statuses_df.select(*_SCOPE_COLUMNS).schema
    combined_df = union_by_name(
        *[
            version.read(table, scope_schema).select(
                *_SCOPE_COLUMNS, F.lit(table).alias("table")
            )
            for table in _ROW_COUNT_TABLES.values()
        ],
        eligible_df.select(*_SCOPE_COLUMNS, "award_usd"),
    )
    totals_df = combined_df.groupBy(*_SCOPE_COLUMNS).agg(
        *[
            F.count_if(F.col("table") == table).alias(name)
            for name, table in _ROW_COUNT_TABLES.items()
        ],
        round_to_cents(F.sum("award_usd")).alias("eligible_usd"),
    )
    is_published = F.col("status") == "published"
    return statuses_df.join(totals_df, _SCOPE_COLUMNS, "left").withColumns(
        {
            name: F.when(is_published, F.coalesce(name, F.lit(0)))
            for name in [*_ROW_COUNT_TABLES, "eligible_usd"]
        }
    )
