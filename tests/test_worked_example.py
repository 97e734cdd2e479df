"""Tests against hand-calculated results for a small example export."""

from datetime import date

import pytest

from prizeledger.operators import careers, issues, rankings, results, trends
from prizeledger.operators.cleaning import DuplicateContestError, clean_contests
from prizeledger.sources.tables import read_contests
from tests.example_export import CONTESTS, FINDINGS
from tests.support import award, contest, ledger_of, collect_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def ledger(spark):
    return ledger_of(spark, CONTESTS, FINDINGS)


def size(awards):
    return tuple(awards.selectExpr("count(*)", "sum(award_usd)").first())


def test_award_subset_counts_and_totals(ledger):
    subsets = [
        ledger.kept,
        ledger.joined,
        ledger.dated,
        ledger.eligible(),
        ledger.eligible(2022),
        ledger.shown,
    ]
    assert list(map(size, subsets)) == [
        (9, 11_500),
        (8, 11_470),
        (7, 11_400),
        (6, 11_300),
        (2, 800),
        (6, 11_100),
    ]


def test_handle_case_variants_are_separate_in_leaderboard_and_merged_in_totals(ledger):
    leaderboard = results.number_by_first_award(
        results.leaderboard(ledger.kept, ledger.contests)
    )
    totals = results.all_time_totals(
        results.contest_results(ledger.kept, ledger.contests)
    )
    assert collect_sorted_rows(leaderboard, "id", "handle", "prize_money_usd") == [
        (1, "ann", 4_500),
        (2, "bob", 6_000),
        (3, "cy", 300),
        (4, "Ann", 500),
    ]
    assert collect_sorted_rows(totals) == [
        (1, "bob", 6_000),
        (2, "ann", 5_000),
        (3, "cy", 300),
    ]


def test_trends_are_sorted_by_period(ledger):
    years = trends.yearly_trend(ledger.dated)
    assert collect_rows(years, "year", "payout_usd") == [
        ("2019", 100),
        ("2021", 10_500),
        ("2022", 300),
        ("2024", 500),
    ]
    months = [row.month for row in trends.monthly_trend(ledger.dated).collect()]
    assert months == ["2024-12", "2022-01", "2021-12", "2021-01", "2019-06"]
    weeks = [("2019-W22", 1), ("2020-W53", 2), ("2021-W52", 1), ("2025-W01", 1)]
    for ascending, expected in {True: weeks, False: weeks[::-1]}.items():
        counts = trends.period_participants(ledger.shown, ascending).where(
            "grain = 'week'"
        )
        assert collect_rows(counts, "period", "participants") == expected


def test_career_spans_and_buckets(ledger):
    assert collect_sorted_rows(
        careers.careers(ledger.shown),
        "handle",
        "span_months",
        "span_bucket",
        "payout_bucket",
    ) == [
        ("ann", 48, "25-48m", "<5k"),
        ("bob", 12, "7-12m", "5k-20k"),
        ("cy", 1, "1-3m", "<5k"),
    ]


def test_density_rounds_payouts_half_even_to_thousands(spark):
    awards = [
        award("1", f"h{usd}", usd)
        for usd in (500, 1_500, 2_500, "2500.0000000001", 18_000)
    ]
    density = careers.span_payout_density(
        careers.careers(ledger_of(spark, CONTESTS, awards).shown)
    )
    assert collect_sorted_rows(density) == [(1, 1, 1), (1, 3, 2), (1, 4, 1), (1, 18, 1)]


def test_top_handles_rank_by_rounded_totals_and_top_earners_by_exact_totals(spark):
    ledger = ledger_of(
        spark, CONTESTS, [award("1", "ann", "1.001"), award("1", "bob", "1.004")]
    )
    assert collect_rows(
        rankings.top_handles_all_time(ledger.kept, 1), "handle_norm"
    ) == [("ann",)]
    assert collect_rows(careers.top_earner_spans(ledger.dated, 1), "handle_norm") == [
        ("bob",)
    ]


def test_split_audit_tolerance_is_inclusive(spark):
    awards = [
        award("1", "ann", finding=points, pie="1", split="1", slice=points)
        for points in ("0.999", "0.998999")
    ]
    assert collect_rows(
        issues.award_split_audit(ledger_of(spark, [], awards).kept), "finding"
    ) == [("0.998999",)]


def test_rejects_duplicate_contest_ids_after_trimming(spark):
    with pytest.raises(DuplicateContestError, match="'2'"):
        ledger_of(spark, [*CONTESTS, contest(" 2\t")], FINDINGS)


def test_clean_contests_is_idempotent(spark, odd_dir):
    cleaned_df = read_contests(spark, odd_dir)
    assert collect_sorted_rows(clean_contests(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )
