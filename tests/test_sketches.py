"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from prizeledger.operators import sketches
from prizeledger.operators.enrichment import add_periods
from prizeledger.plans.catalog import get_reference_sql
from prizeledger.plans.estimates import queries
from prizeledger.plans.report.queries import top_sponsors
from tests.support import query_reference_rows, collect_rows, collect_sorted_rows


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_participants_within_error_bounds(spark, data_dir):
    handles_by_period = defaultdict(set)
    for handle, *periods in query_reference_rows(
        data_dir, "SELECT DISTINCT handle_norm, week, month, year, 'all' FROM shown"
    ):
        for period in zip(("week", "month", "year", "all"), periods):
            handles_by_period[period].add(handle)
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(queries.approx_participants(spark, data_dir))
    }
    assert estimates == {
        period: pytest.approx(len(handles), rel=0.05, abs=2)
        for period, handles in handles_by_period.items()
    }


def test_approx_award_quantiles_within_rank_error(spark, data_dir):
    groups = sorted(
        query_reference_rows(
            data_dir,
            "SELECT year, severity, list(usd::DOUBLE ORDER BY usd) FROM dated GROUP BY ALL",
        )
    )
    estimates = collect_sorted_rows(queries.approx_award_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (year, severity, len(values)) for year, severity, values in groups
    ]
    for (*_, values), row in zip(groups, estimates):
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * len(values) + 1
                and upper_rank >= (quantile - 0.005) * len(values) - 1
            )


def test_approx_frequent_handles_within_error_bounds(spark, data_dir):
    awards = query_reference_rows(data_dir, "SELECT year, handle_norm FROM dated")
    handle_counts = Counter(awards)
    year_counts = Counter(year for year, _ in awards)
    estimates = collect_rows(queries.approx_frequent_handles(spark, data_dir))
    assert {
        key
        for key, count in handle_counts.items()
        if count >= 0.005 * year_counts[key[0]]
    } <= {row[:2] for row in estimates}
    for year, handle, year_rows, estimate in estimates:
        assert (
            year_rows == year_counts[year]
            and handle_counts[year, handle] >= 0.003 * year_rows
        )
        assert abs(estimate - handle_counts[year, handle]) <= 0.002 * year_rows


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    handle = (
        F.when(row_id % 200 == 0, "frequent")
        .when(row_id % 400 == 1, "rare")
        .otherwise(F.hex(row_id % 300_000))
    )
    awards = add_periods(
        spark.range(400_000).select(
            handle.alias("handle_norm"),
            F.when(row_id < 200_000, "Acme").otherwise("Bolt").alias("contest_sponsor"),
            F.make_date(F.lit(2024), F.lit(1), row_id % 28 + 1).alias("contest_start"),
            F.lit(1).alias("award_usd"),
        )
    )
    all_time_df = sketches.estimate_participants(
        sketches.daily_participant_sketches(awards)
    ).where("grain = 'all'")
    assert all_time_df.first().participants_estimate == pytest.approx(297_752, rel=0.03)
    assert sketches.estimate_sponsor_overlap(awards).first()[2:] == pytest.approx(
        (297_752, 99_252), rel=0.03
    )
    frequent_handles = collect_rows(
        sketches.estimate_frequent_handles(awards), "handle_norm", "rows_estimate"
    )
    assert frequent_handles == [("frequent", pytest.approx(2_000, abs=200))]
