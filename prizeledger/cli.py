"""Command-line interface with one subcommand per job."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prizeledger import schemas
from prizeledger.jobs import (
    dashboard,
    downloads,
    history,
    income,
    merge,
    report,
    serving,
    side_tables,
    sync,
)
from prizeledger.jobs.report_page import render_report_page
from prizeledger.operators.cleaning import DuplicateContestError
from prizeledger.operators.enrichment import DEFAULT_REPO_HOME
from prizeledger.operators.ledger import DEFAULT_MIN_YEAR
from prizeledger.operators.rankings import DEFAULT_TOP_N, top_earners
from prizeledger.operators.results import get_handle_findings
from prizeledger.operators.selection import MAX_TOP_N, MIN_TOP_N, Selection
from prizeledger.plans.catalog import all_queries
from prizeledger.session import build_session, scratch_space
from prizeledger.sources.csv_files import read_contest_export, read_finding_export
from prizeledger.sources.lookups import LOOKUPS, lookup_rows
from prizeledger.sources.snapshot import Snapshot
from prizeledger.sources.versions import (
    NotPublishedError,
    get_latest_version,
    superseded,
)
from prizeledger.streaming.award_feed import AwardBursts, AwardIngest, DailyAwards
from prizeledger.streaming.both_feeds import BothFeedsJob, both_feeds
from prizeledger.streaming.contest_feed import ContestUpsert
from prizeledger.streaming.job import StreamingJob, read_landing
from prizeledger.streaming.live_snapshot import LiveSnapshot
from prizeledger.streaming.sponsors import SponsorPayouts
from prizeledger.streaming.standings import (
    RunningCareers,
    RunningLeaderboard,
    RunningMonthlyTrend,
)


def ranking_length(text: str) -> int:
    """Parse and validate the ``--top-n`` option."""
    if not MIN_TOP_N <= int(text) <= MAX_TOP_N:
        raise ArgumentTypeError(f"must be from {MIN_TOP_N} to {MAX_TOP_N}")
    return int(text)


_STREAMING_AGGREGATES = {
    "leaderboard": RunningLeaderboard,
    "monthly-trend": RunningMonthlyTrend,
    "careers": RunningCareers,
}

_ARGUMENTS = {
    "contests": {"help": "the contest export: a CSV file or a folder of them"},
    "findings": {"help": "the award export: a CSV file or a folder of them"},
    "files": {"help": "a Parquet table of downloaded files"},
    "snapshot": {"help": "the location of the snapshot"},
    "output": {"help": "the location of the job's output"},
    "landing": {"help": "the folder in which the stream's Parquet files land"},
    "contest_landing": {"help": "the folder in which the contest feed lands"},
    "award_landing": {"help": "the folder in which the award feed lands"},
    "aggregate": {"choices": _STREAMING_AGGREGATES},
    "table": {"help": "the name of a stored table, report section or dashboard view"},
    "handle": {"help": "a handle, spelled as in the export"},
    "period": {"help": "a month as in 2024-12, or a year"},
    "statement": {
        "help": "Spark SQL over the snapshot's five tables, its sets of awards and the library's functions"
    },
    "lookup": {
        "choices": LOOKUPS,
        "metavar": "lookup",
        "help": f"one of {', '.join(LOOKUPS)}",
    },
    "live_output": {
        "nargs": "?",
        "help": "a location apart from the snapshot; by default its readers see the feeds",
    },
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of those that the command 'list' prints",
    },
    "data": {"help": "a folder of raw tables, each stored as <name>.parquet"},
    "--min-year": {
        "type": int,
        "default": DEFAULT_MIN_YEAR,
        "help": "the first year that the aggregates count",
    },
    "--repo-home": {
        "default": DEFAULT_REPO_HOME,
        "help": "host and organisation of the site's own repositories",
    },
    "--from": {
        "dest": "start_date",
        "type": date.fromisoformat,
        "help": "the first start date",
    },
    "--to": {
        "dest": "end_date",
        "type": date.fromisoformat,
        "help": "the range ends as this date begins",
    },
    "--through": {
        "dest": "end_date",
        "type": date.fromisoformat,
        "help": "the last start date",
    },
    "--sponsor": {
        "dest": "sponsors",
        "action": "append",
        "default": [],
        "help": "may be repeated",
    },
    "--handle": {
        "dest": "handles",
        "action": "append",
        "default": [],
        "type": str.lower,
        "help": "may be repeated",
    },
    "--coin": {
        "dest": "coins",
        "action": "append",
        "default": [],
        "help": "may be repeated",
    },
    "--keys": {
        "nargs": "+",
        "action": "append",
        "required": True,
        "help": "values to find; once for each column",
    },
    "--top-n": {
        "type": ranking_length,
        "default": DEFAULT_TOP_N,
        "help": "the length of the rankings",
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    "--save": {
        "help": "write the whole result as Parquet to this new folder instead of printing it"
    },
    "--every": {
        "help": "keep running with a batch this often, as in '5 minutes'; by default, catch up and stop"
    },
    "--batch-bytes": {
        "type": int,
        "help": "the most input in one batch; by default, all that has landed",
    },
}


def _run_sync(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the snapshot from the two CSV exports."""
    snapshot = sync.sync_exports(
        spark,
        args.contests,
        args.findings,
        args.snapshot,
        args.min_year,
        args.repo_home,
    )
    snapshot.import_counts().show(truncate=False)
    sync.summarize_snapshot(snapshot).show(truncate=False)


def _run_sync_downloads(spark: SparkSession, args: Namespace) -> None:
    """Publish the snapshot tables for every valid download and count downloads by status."""
    version = downloads.publish_downloads(
        spark.read.parquet(args.files), args.output, args.min_year, args.repo_home
    )
    version.read("downloads").groupBy("status").count().show()


def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the two CSV exports, write the flagged findings and count them by reason."""
    exports = read_contest_export(spark, args.contests), read_finding_export(
        spark, args.findings
    )
    flagged_df = side_tables.publish_flagged_findings(
        *exports, args.output, args.min_year
    )
    flagged_df.groupBy("reasons").count().orderBy("count", ascending=False).show(
        args.rows, truncate=False
    )


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the snapshot into the stored per-contest results and count the changes."""
    ledger = Snapshot.open(spark, args.snapshot).ledger(args.repo_home)
    merge.merge_results(ledger, args.output, args.min_year).groupBy(
        "action"
    ).count().show()


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the report from the snapshot."""
    print(f"report: {report.publish_report(spark, args.snapshot, args.output).folder}")


def _page(spark: SparkSession, args: Namespace) -> None:
    """Print the latest published report as HTML."""
    print(render_report_page(get_latest_version(spark, args.output)))


def _run_income(spark: SparkSession, args: Namespace) -> None:
    """Export every handle's monthly and yearly income as CSV."""
    export = income.export_income(spark, args.snapshot, args.output)
    print(
        f"{export.monthly_rows} monthly and {export.yearly_rows} yearly rows in {export.version.folder}"
    )
    print(f"Top earners of the latest month, {export.latest_month}:")
    for row in export.latest_top:
        print(f"{row.position:>3}  {row.award_usd:>16,.2f}  {row.handle_norm}")


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard views using the given filters."""
    version = dashboard.refresh_dashboard(
        spark, args.snapshot, args.output, _selection_from_args(args), args.top_n
    )
    print(f"views: {version.folder}")
    version.read("selection_kpis").show(truncate=False)


def _run_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the monthly history of the all-time leaderboard from the snapshot."""
    print(
        f"{history.publish_history(spark, args.snapshot, args.output, args.min_year).count()} lines of standings"
    )


def _top(spark: SparkSession, args: Namespace) -> None:
    """Show the top earners for a month or year using the given filters."""
    awards_df = _selection_from_args(args).apply(
        Snapshot.open(spark, args.snapshot).ledger().shown
    )
    ranking_df = top_earners(
        awards_df, "month" if "-" in args.period else "year", args.top_n, args.period
    )
    ranking_df.orderBy("position").show(args.top_n, truncate=False)


def _run_sketch(spark: SparkSession, args: Namespace) -> None:
    """Write daily participant sketches and estimate distinct participants for every period."""
    side_tables.publish_participant_sketches(
        Snapshot.open(spark, args.snapshot).ledger(), args.output
    )
    _save_or_show(
        side_tables.estimate_participants_from_sketches(spark, args.output).orderBy(
            "grain", "period"
        ),
        args,
    )


def _run_participants(spark: SparkSession, args: Namespace) -> None:
    """Write exact daily participant sets and count distinct participants per week, month and year."""
    awards_df = Snapshot.open(spark, args.snapshot).ledger().shown
    _save_or_show(
        side_tables.publish_participant_sets(awards_df, args.output).per_period(), args
    )


def _run_count_participants(spark: SparkSession, args: Namespace) -> None:
    """Count distinct participants in an inclusive date range from the stored daily sets."""
    date_range = args.start_date or date.min, args.end_date or date.max
    print(
        side_tables.read_participant_sets(spark, args.output)
        .between(*date_range)
        .first()
        .participants
    )


def _run_serve(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the report, income exports, dashboard and precomputed query results from one snapshot version."""
    serving.serve(spark, args.snapshot, args.output).orderBy("output_name").show(
        truncate=False
    )


def _run_find(spark: SparkSession, args: Namespace) -> None:
    """Look up stored rows by contest, handle, sponsor or start date."""
    _save_or_show(lookup_rows(spark, args.snapshot, args.lookup, *args.keys), args)


def _run_show(spark: SparkSession, args: Namespace) -> None:
    """Show a table from a batch job's latest output."""
    _save_or_show(get_latest_version(spark, args.output).read(args.table), args)


def _run_handle(spark: SparkSession, args: Namespace) -> None:
    """Show a handle's first awards in the snapshot."""
    snapshot = Snapshot.open(spark, args.snapshot)
    awards_df = get_handle_findings(
        snapshot.table("findings"), snapshot.table("contests"), args.handle, args.rows
    )
    awards_df.show(args.rows, truncate=False)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement on the snapshot."""
    Snapshot.open(spark, args.snapshot).open_to_sql(repo_home=args.repo_home)
    _save_or_show(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of raw tables."""
    _save_or_show(all_queries()[args.name](spark, args.data), args)


def _run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List a job's superseded output directories, which new readers no longer need."""
    print(*superseded(spark, args.output), sep="\n")


def _run_stream_standings(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update an aggregate from a stream of raw findings and the snapshot's contests."""
    job = _STREAMING_AGGREGATES[args.aggregate](
        Snapshot.open(spark, args.snapshot).table("contests"), args.output
    )
    _run_streaming_job(
        job,
        _read_landing_stream(spark, args, args.landing, schemas.RAW_FINDINGS_SCHEMA),
        args,
    )


def _run_stream_awards(spark: SparkSession, args: Namespace) -> None:
    """Ingest the award feed and incrementally update its daily totals and bursts."""
    job = AwardIngest(
        spark,
        args.output,
        [DailyAwards(spark, args.output), AwardBursts(spark, args.output)],
    )
    _run_streaming_job(
        job,
        _read_landing_stream(
            spark, args, args.award_landing, schemas.FINDING_FEED_SCHEMA
        ),
        args,
    )


def _run_stream_contests(spark: SparkSession, args: Namespace) -> None:
    """Upsert the contest feed into a table seeded with the snapshot's contests."""
    job = ContestUpsert(spark, args.output)
    job.seed(Snapshot.open(spark, args.snapshot).table("contests"))
    _run_streaming_job(
        job,
        _read_landing_stream(
            spark, args, args.contest_landing, schemas.CONTEST_FEED_SCHEMA
        ),
        args,
    )


def _run_stream_sponsors(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update payouts per sponsor from the contest and award feeds."""
    job = SponsorPayouts(spark, args.output)
    job.seed(Snapshot.open(spark, args.snapshot).table("contests"))
    _run_on_combined_feeds(job, args)


def _run_stream_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update all five snapshot tables from the contest and award feeds."""
    job = LiveSnapshot(spark, args.live_output or args.snapshot, args.repo_home)
    job.seed(Snapshot.open(spark, args.snapshot))
    _run_on_combined_feeds(job, args)


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "sync": (_run_sync, "contests findings snapshot --min-year --repo-home"),
    "sync-downloads": (_run_sync_downloads, "files output --min-year --repo-home"),
    "validate": (_run_validate, "contests findings output --min-year --rows"),
    "merge": (_run_merge, "snapshot output --min-year --repo-home"),
    "report": (_run_report, "snapshot output"),
    "page": (_page, "output"),
    "income": (_run_income, "snapshot output"),
    "dashboard": (
        _run_dashboard,
        "snapshot output --from --to --sponsor --handle --coin --top-n",
    ),
    "history": (_run_history, "snapshot output --min-year"),
    "top": (_top, "snapshot period --from --to --sponsor --handle --coin --top-n"),
    "sketch": (_run_sketch, "snapshot output --rows --save"),
    "participants": (_run_participants, "snapshot output --rows --save"),
    "count-participants": (_run_count_participants, "output --from --through"),
    "serve": (_run_serve, "snapshot output"),
    "find": (_run_find, "snapshot lookup --keys --rows --save"),
    "show": (_run_show, "output table --rows --save"),
    "handle": (_run_handle, "snapshot handle --rows"),
    "sql": (_run_sql, "snapshot statement --repo-home --rows --save"),
    "query": (_run_query, "name data --rows --save"),
    "superseded": (_run_superseded, "output"),
    "stream-standings": (
        _run_stream_standings,
        "aggregate snapshot landing output --every --batch-bytes",
    ),
    "stream-awards": (_run_stream_awards, "award_landing output --every --batch-bytes"),
    "stream-contests": (
        _run_stream_contests,
        "snapshot contest_landing output --every --batch-bytes",
    ),
    "stream-sponsors": (
        _run_stream_sponsors,
        "snapshot contest_landing award_landing output --every --batch-bytes",
    ),
    "stream-snapshot": (
        _run_stream_snapshot,
        "snapshot contest_landing award_landing live_output --repo-home --every --batch-bytes",
    ),
}


def _selection_from_args(args: Namespace) -> Selection:
    return Selection(
        args.start_date, args.end_date, args.sponsors, args.handles, args.coins
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def _read_landing_stream(
    spark: SparkSession, args: Namespace, landing_dir: str, schema: StructType
) -> DataFrame:
    return read_landing(spark, landing_dir, schema, args.batch_bytes)


def _run_streaming_job(
    job: StreamingJob, stream_df: DataFrame, args: Namespace
) -> None:
    job.start(stream_df, args.every).awaitTermination()


def _run_on_combined_feeds(job: BothFeedsJob, args: Namespace) -> None:
    revisions_df = _read_landing_stream(
        job.spark, args, args.contest_landing, schemas.CONTEST_FEED_SCHEMA
    )
    _run_streaming_job(
        job,
        both_feeds(
            revisions_df,
            _read_landing_stream(
                job.spark, args, args.award_landing, schemas.FINDING_FEED_SCHEMA
            ),
        ),
        args,
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="prizeledger", description="Analytics on contest awards."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if an export is rejected or the snapshot is missing."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:<28}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    spark = spark or build_session()
    try:
        with scratch_space(spark):
            handler(spark, args)
    except (DuplicateContestError, NotPublishedError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
