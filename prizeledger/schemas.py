"""Schemas for the exports, feeds and snapshot tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Decimal types for a single amount, an exact sum of amounts, and a sum rounded to cents.
MONEY = DecimalType(28, 10)
MONEY_SUM = DecimalType(38, 10)
CENTS = DecimalType(31, 2)

# Header names of the two CSV exports. Table columns use the same names in lowercase.
CONTEST_HEADERS = (
    "contestid",
    "title",
    "sponsor",
    "details",
    "start_time",
    "end_time",
    "amount",
    "repo",
    "findingsRepo",
    "hide",
    "league",
)
FINDING_HEADERS = (
    "contest",
    "handle",
    "finding",
    "risk",
    "score",
    "pie",
    "split",
    "slice",
    "award",
    "awardCoin",
    "awardUSD",
)
CONTEST_COLUMNS = tuple(header.lower() for header in CONTEST_HEADERS)
FINDING_COLUMNS = tuple(header.lower() for header in FINDING_HEADERS)

TIME_COLUMNS = ("start_time", "end_time")
SCORE_COLUMNS = ("score", "pie", "split", "slice")
MONEY_COLUMNS = ("award", "awardusd")


def layout(**columns: DataType) -> StructType:
    """Build a schema from keyword arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def texts(column_names: Iterable[str]) -> dict[str, DataType]:
    """Map each of ``column_names`` to the string type."""
    return dict.fromkeys(column_names, TEXT)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in schema order, and cast them to the declared types."""
    return df.selectExpr(*[_cast_sql(f"`{field.name}`", field) for field in schema])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(*[_cast_sql("NULL", field) for field in schema])
    )


def _cast_sql(expr: str, field: StructField) -> str:
    """Build a cast as a SQL string, which takes one JVM call instead of a dozen with the Column API."""
    sql_type = (
        "timestamp_ltz"
        if field.dataType == TIMESTAMP
        else field.dataType.simpleString()
    )
    return f"cast({expr} AS {sql_type}) AS `{field.name}`"


ENVELOPE_FIELDS = {
    "message_id": LONG,
    "published_at": TIMESTAMP,
    "received_at": TIMESTAMP,
}
_CLEAN_FINDING_FIELDS = (
    texts(FINDING_COLUMNS)
    | dict.fromkeys(SCORE_COLUMNS, DOUBLE)
    | dict.fromkeys(MONEY_COLUMNS, MONEY)
)

CONTESTS_SCHEMA = layout(**texts(CONTEST_COLUMNS))
RAW_FINDINGS_SCHEMA = layout(row_no=LONG, **texts(FINDING_COLUMNS))
CONTEST_FEED_SCHEMA = layout(**ENVELOPE_FIELDS, **texts(CONTEST_COLUMNS))
REVISED_CONTESTS_SCHEMA = layout(
    **texts(CONTEST_COLUMNS), message_id=LONG, published_at=TIMESTAMP
)
FINDING_FEED_SCHEMA = layout(**ENVELOPE_FIELDS, **texts(FINDING_COLUMNS))
AWARD_MESSAGES_SCHEMA = layout(**ENVELOPE_FIELDS, **_CLEAN_FINDING_FIELDS)
EXPORT_FILES_SCHEMA = layout(
    file_id=LONG,
    download_id=LONG,
    kind=TEXT,
    url=TEXT,
    fetched_at=TIMESTAMP,
    payload=BinaryType(),
)
SAVED_FILTERS_SCHEMA = layout(
    filter_id=LONG,
    start_date=DATE,
    end_date=DATE,
    sponsors=ArrayType(TEXT),
    handles=ArrayType(TEXT),
    coins=ArrayType(TEXT),
    top_n=INT,
)

_RESULT_METRIC_FIELDS = {
    "prize_money_usd": CENTS,
    **dict.fromkeys(
        ("total_reports", "high_all", "high_solo", "med_all", "med_solo", "gas_all"),
        LONG,
    ),
}

FINDINGS_SCHEMA = layout(id=LONG, **_CLEAN_FINDING_FIELDS)
_CONTEST_METADATA_FIELDS = {
    **texts(["contest_report_repo", "contest_sponsor", "contest_desc"]),
    "start_date": DATE,
    "end_date": DATE,
    "prize_pool_usd": MONEY,
}
CONTEST_RESULTS_SCHEMA = layout(
    id=LONG,
    contest=TEXT,
    **_CONTEST_METADATA_FIELDS,
    handle=TEXT,
    handle_norm=TEXT,
    **_RESULT_METRIC_FIELDS,
)

# Snapshot results are partitioned by contest start year.
YEAR_PARTITION_FIELDS = {"start_year": INT}
CONTEST_DETAIL_FIELDS = _CONTEST_METADATA_FIELDS | YEAR_PARTITION_FIELDS

LEADERBOARD_SCHEMA = layout(
    id=LONG,
    handle=TEXT,
    handle_norm=TEXT,
    timeframe=TEXT,
    period_start=DATE,
    period_end=DATE,
    **_RESULT_METRIC_FIELDS,
)
KEY_VALUES_SCHEMA = layout(key=TEXT, value=TEXT)
IMPORT_COUNTS_SCHEMA = layout(
    table_name=TEXT,
    rows_read=LONG,
    rows_stored=LONG,
    rows_dropped=LONG,
    blank_contest=LONG,
    blank_handle=LONG,
)

SNAPSHOT_SCHEMAS = {
    "contests": CONTESTS_SCHEMA,
    "findings": FINDINGS_SCHEMA,
    "contest_results": StructType(
        [*CONTEST_RESULTS_SCHEMA, *layout(**YEAR_PARTITION_FIELDS)]
    ),
    "leaderboard_snapshots": LEADERBOARD_SCHEMA,
    "import_meta": KEY_VALUES_SCHEMA,
}
