"""Test that row numbering and joins stay correct and distributed when a hot key holds a third of the rows."""

import contextlib
import io
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from prizeledger.operators import ordering
from prizeledger.operators.activity import count_concurrent_contests
from prizeledger.operators.joins import lookup
from prizeledger.plans.catalog import all_queries
from prizeledger.session import materialize, settings
from prizeledger.streaming.standings import RunningLeaderboard
from tests.support import (
    contest,
    final_adaptive_plan,
    frame,
    ledger_of,
    physical_plan,
    collect_rows,
    collect_sorted_rows,
)

QUERIES = all_queries()

# Simulate terabyte-scale execution on a few megabytes: disable auto-broadcast and lower partition size thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 100 != 1, F.col("id") % 1_000
    )
    df = spark.range(ROW_COUNT).select(
        key.alias("key"),
        F.xxhash64("id").alias("name"),
        (F.col("id") % 7).alias("value"),
    )
    with settings(spark, LARGE_SCALE_CONF):
        yield df


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def formatted(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize("by", [[], ["key"]])
def test_positions_match_window_row_number(skewed, by):
    order_by = [F.desc("value"), "name"]
    actual_df = ordering.add_positions(skewed, order_by, by)
    window = Window.partitionBy(*by)
    expected_df = skewed.withColumns(
        {
            "position": F.row_number().over(window.orderBy(*order_by)),
            "group_size": F.count("*").over(window),
        }
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    assert max_partition_size(actual_df) < ROW_COUNT / 4


def test_ranks_match_window_rank(skewed):
    expected_df = skewed.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    assert collect_sorted_rows(
        ordering.ranks(skewed, "value", "name", by=["key"])
    ) == collect_sorted_rows(expected_df)


def test_dense_ids_support_full_64_bit_key_range(spark):
    keys = [
        -(2**63),
        -(2**47),
        -1,
        0,
        1,
        *[2**bits + offset for bits in range(2, 63) for offset in (-1, 0)],
        2**63 - 1,
    ]
    numbered_df = ordering.add_dense_ids(
        frame(spark, "key long", [(key,) for key in reversed(keys)]), "key"
    )
    assert collect_sorted_rows(numbered_df, "id", "key") == list(enumerate(keys, 1))


def test_lookup_uses_skew_join_between_two_aggregations(skewed):
    key_counts_df = skewed.groupBy("key").count()
    has_all_rows = F.count("*") == F.max("count")
    totals_df = (
        lookup(skewed, key_counts_df, "key")
        .groupBy("key")
        .agg(F.max("name"), has_all_rows.alias("whole"))
    )
    assert "skew=true" in final_adaptive_plan(totals_df)
    assert set(collect_rows(totals_df, "whole")) == {(True,)}


def test_period_rankings_apply_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(QUERIES["top_earners_by_year"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*20, Partial", plan)


def test_scans_prune_unused_columns(spark, sample_dir):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        physical_plan(QUERIES["yearly_trend"](spark, sample_dir)),
    )
    assert scans == [
        "contest:string,handle:string,awardusd:string",
        "contestid:string,start_time:string",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "latest_month_top",
        "solo_findings",
        "earnings_history",
        "population_funnel",
        "award_split_audit",
    ],
)
def test_findings_are_scanned_once(spark, sample_dir, name):
    assert (
        final_adaptive_plan(QUERIES[name](spark, sample_dir)).count(
            "FileScan parquet [contest#"
        )
        == 1
    )


def test_numbering_findings_adds_one_scan_of_key_columns(spark, sample_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        final_adaptive_plan(QUERIES["clean_findings"](spark, sample_dir)),
    )
    assert sorted(len(columns.split(",")) for columns in scans) == [3, 12]


@pytest.mark.parametrize(
    "name", ["eligible_findings", "joined_awards", "contest_times"]
)
def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, sample_dir, name):
    with settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), contextlib.redirect_stdout(io.StringIO()) as output:
        QUERIES[name](spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", output.getvalue()))) < 8_000
    )


def test_concurrent_contest_counts_support_extreme_date_ranges(spark):
    intervals = {
        "all": ("0001-01-01", "9999-12-31"),
        "a": ("1969-12-30", "1970-01-01"),
        "b": ("1970-01-01", "2020-01-01"),
    }
    intervals["c"] = ("9999-12-31", "9999-12-31")
    ledger = ledger_of(
        spark,
        [
            contest(name, start, end_time=end)
            for name, (start, end) in intervals.items()
        ],
        [],
    )
    concurrency_df = count_concurrent_contests(ledger.kept, ledger.contests)
    assert collect_sorted_rows(
        concurrency_df, "contestid", "rivals", "peak_rivals"
    ) == [("a", 2, 2), ("all", 3, 2), ("b", 2, 2), ("c", 1, 1)]
