"""Test participant counts from persisted daily bitmaps against counts computed directly from awards."""

from datetime import date

from pyspark.sql import functions as F

from prizeledger.jobs.side_tables import publish_participant_sets
from prizeledger.operators.trends import period_participants
from prizeledger.sources.tables import read_ledger
from tests.support import frame, collect_rows, collect_sorted_rows


def test_all_grains_roll_up_from_daily_table_only(spark, sample_dir, tmp_path):
    awards_df = read_ledger(spark, sample_dir).shown
    periods_df = publish_participant_sets(awards_df, str(tmp_path)).per_period()
    assert (
        collect_rows(periods_df) == collect_rows(period_participants(awards_df)) != []
    )
    assert periods_df.dtypes == period_participants(awards_df).dtypes
    assert {file.split("/")[-2] for file in periods_df.inputFiles()} == {"days"}


def test_overlapping_incremental_loads_preserve_handle_ids_and_match_full_rebuild(
    spark, tmp_path
):
    # Use more handles than fit in one bitmap bucket, with one hot key in a third of the awards.
    awards_df = spark.range(200_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'busy', 'h' || id % 70001) AS handle_norm",
        "date'2024-12-01' + int(id % 61) AS start_date",
    )
    initial_sets = publish_participant_sets(
        awards_df.where("id < 50000"), str(tmp_path), extend=True
    )
    updated_sets = publish_participant_sets(
        awards_df.where("id >= 40000"), str(tmp_path), extend=True
    )

    handle_count = awards_df.select("handle_norm").distinct().count()
    assert initial_sets.handles.exceptAll(updated_sets.handles).isEmpty()
    assert collect_rows(
        updated_sets.handles.agg(F.count_distinct("number"), F.max("number"))
    ) == [(handle_count, handle_count)]
    assert (
        updated_sets.days.count()
        == updated_sets.days.select("start_date", "piece").distinct().count()
        > 2 * 61
    )
    for date_range in [
        (date.min, date.max),
        (date(2024, 12, 30), date(2025, 1, 2)),
        (date(2030, 1, 1), date.max),
    ]:
        expected_df = awards_df.where(
            F.col("start_date").between(*map(str, date_range))
        ).agg(F.count_distinct("handle_norm"))
        assert collect_rows(updated_sets.between(*date_range)) == collect_rows(
            expected_df
        )


def test_trailing_windows_end_at_month_end_and_include_start_date(spark, tmp_path):
    rows = [
        ("ann", date(2024, 1, 1)),
        ("bob", date(2024, 1, 2)),
        ("bob", date(2024, 1, 31)),
    ]
    awards_df = frame(
        spark,
        "handle_norm string, start_date date",
        [*rows, ("cy", date(2024, 3, 1)), ("dee", None)],
    )
    assert collect_sorted_rows(
        publish_participant_sets(awards_df, str(tmp_path)).trailing([1, 30, 90])
    ) == [
        ("2024-01", 1, 1),
        ("2024-01", 30, 1),
        ("2024-01", 90, 2),
        ("2024-02", 30, 1),
        ("2024-02", 90, 2),
        ("2024-03", 90, 2),
    ]
