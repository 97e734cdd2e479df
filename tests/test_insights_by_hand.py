"""Test trends, cohorts and leaderboards on small exports against hand-computed results."""

from datetime import date

from tests.support import award, contest


def make_dated_export(*findings):
    """Build an export from the findings, using each contest ID as its start date."""
    return {
        "contests": [contest(day, day) for day in {row["contest"] for row in findings}],
        "findings": findings,
    }


def test_solo_findings(expect):
    day = "2024-01-01"
    export = make_dated_export(
        award(day, "Ann", "1.004"),
        award(day, "ann", "1.004", "h-01"),
        award(day, "ann", 3, "L-1"),
        award(day, "ann", 9, "M-1"),
        award(day, "bob", 9, "m-1"),
        award(day, "cy", 9, "G-1"),
        award("2019-12-31", "bob", 9),
    )
    expect(
        "solo_findings", [("ann", 1, 1, 2, 1, 5.01), ("bob", 0, 0, 1, 0, 0)], **export
    )


def test_sponsor_monitoring_compares_only_consecutive_years(expect):
    contests = [
        contest("1", "2021-01-01", sponsor=None),
        contest("2", "2021-06-01", sponsor="Unknown"),
        contest("3", "2022-01-01", sponsor=" "),
        contest("4", "2024-01-01", sponsor="Unknown"),
    ]
    findings = [
        award("1", "Ann", 4),
        award("1", "bob", 4, "h-01"),
        award("2", "ann", 1),
        award("2", "ann", 1, "M-1"),
        award("3", "ann", 3, "G-1"),
        award("4", "ann", 7),
    ]
    expected = [
        ("Unknown", "2021", 2, 2, 4, 10, 75, 2, 5, None),
        ("Unknown", "2022", 1, 1, 1, 3, 0, 0, None, -7),
        ("Unknown", "2024", 1, 1, 1, 7, 100, 1, 7, None),
    ]
    expect("sponsor_monitoring", expected, contests=contests, findings=findings)


def test_period_leaderboards_include_90th_and_365th_day(expect):
    export = make_dated_export(
        award("2023-12-31", "ann", 5),
        award("2023-10-03", "bob", 5),
        award("2023-10-02", "cy", 1),
        award("2023-01-01", "Cy", 1),
        award("2022-12-31", "cy", 8),
    )
    year_bounds = (date(2023, 1, 1), date(2023, 12, 31))
    quarter_bounds = (date(2023, 10, 3), date(2023, 12, 31))
    rankings = [("ann", 5, 1, 1), ("bob", 5, 1, 1), ("cy", 2, 2, 3)]
    expected = [
        ("2022", date(2022, 1, 1), date(2022, 12, 31), "cy", 8, 1, 1),
        *[
            (timeframe, *year_bounds, *row)
            for timeframe in ("2023", "last_365_days")
            for row in rankings
        ],
        *[("last_90_days", *quarter_bounds, *row) for row in rankings[:2]],
    ]
    expect("period_leaderboards", expected, **export)


def test_payout_cube_rounds_each_row_independently(expect):
    findings = [award("1", "Ann", "0.004"), award("1", "ann", "0.004", awardcoin="ORV")]
    expected = [
        (year, sponsor, *cell)
        for year in (None, "2024")
        for sponsor in (None, "Unknown")
        for cell in [(None, 0.01, 2, 1), ("ORV", 0, 1, 1), ("USD", 0, 1, 1)]
    ]
    expect(
        "payout_cube",
        expected,
        contests=[contest("1", sponsor=None)],
        findings=findings,
    )


def test_payout_inequality(expect):
    awards = [
        award("2024-01-01", handle, usd) for handle, usd in zip("abcd", [-5, 1, 3, 6])
    ]
    # Gini is 40 / 80: pairwise differences of 0, 1, 3 and 6 sum to 20 in each direction, divided by 2 * 4 * 10.
    expected = [("2023", 1, None, 0, 0, None), ("2024", 4, 0.5, 1, 6, 60)]
    expect(
        "payout_inequality",
        expected,
        **make_dated_export(*awards, award("2023-01-01", "a", 0))
    )


SEASONS_EXPORT = make_dated_export(
    award("2023-12-31", "Ann", 1),
    award("2023-12-01", "bob", 2),
    award("2024-01-01", "ann", 4),
    award("2024-01-01", "cy", 0),
    award("2024-03-01", "ann", 8),
    award("2024-04-30", "ann", 16),
    award("2024-04-30", "bob", 32),
)


def test_cohort_retention(expect):
    expected = [
        ("2023-12", 0, 2, 2, 100, 3),
        ("2023-12", 1, 2, 1, 50, 4),
        ("2023-12", 3, 2, 1, 50, 8),
        ("2023-12", 4, 2, 2, 100, 48),
        ("2024-01", 0, 1, 1, 100, 0),
    ]
    expect("cohort_retention", expected, **SEASONS_EXPORT)


def test_monthly_participant_flow_includes_empty_months(expect):
    expected = [
        ("2023-12", 2, 2, 0, 0, 0),
        ("2024-01", 2, 1, 1, 0, 1),
        ("2024-02", 0, 0, 0, 0, 2),
        ("2024-03", 1, 0, 0, 1, 0),
        ("2024-04", 2, 0, 1, 1, 0),
    ]
    expect("monthly_participant_flow", expected, **SEASONS_EXPORT)


def test_activity_streaks_break_ties_by_earliest_start(expect):
    expected = [
        ("ann", 2, 2, "2023-12", "2024-01", 1),
        ("bob", 2, 1, "2023-12", "2023-12", 3),
        ("cy", 1, 1, "2024-01", "2024-01", 0),
    ]
    expect("activity_streaks", expected, **SEASONS_EXPORT)


def test_earnings_history_rolling_window_includes_365th_day(expect):
    start_times = {
        "1": "2022-01-01",
        "2": "2022-12-31 08:00",
        "3": "2022-12-31 20:00",
        "4": "2023-01-01",
    }
    findings = [
        award("1", "Ann", 1),
        award("2", "ann", 2),
        award("3", "ann", 4),
        award("4", "ann", 8),
    ]
    expected = [
        ("ann", "1", date(2022, 1, 1), 1, 1, 1, None),
        ("ann", "2", date(2022, 12, 31), 2, 7, 7, 364),
        ("ann", "3", date(2022, 12, 31), 4, 7, 7, 364),
        ("ann", "4", date(2023, 1, 1), 8, 15, 14, 1),
    ]
    expect(
        "earnings_history",
        expected,
        contests=[contest(*pair) for pair in start_times.items()],
        findings=findings,
    )


def test_year_to_date_trend_uses_same_cutoff_day_for_every_year(expect):
    export = make_dated_export(
        award("2021-01-01", "ann", 7),
        award("2023-02-28", "ann", 40),
        award("2023-03-01", "bob", 999),
        award("2024-02-29", "Ann", 20),
        award("2024-01-01", "ann", 30),
    )
    expected = [
        ("2021", "02-29", 7, 1, 1, None),
        ("2023", "02-29", 40, 1, 1, None),
        ("2024", "02-29", 50, 2, 1, 25),
    ]
    expect("year_to_date_trend", expected, **export)


def test_coin_payouts_derive_rates_from_awards_with_both_amounts(expect):
    day = "2024-01-01"
    export = make_dated_export(
        award(day, "ann", 30, award="10", awardcoin="orv"),
        award(day, "bob", 45, awardcoin="ORV"),
        award(day, "cy", "n/a", award="5", awardcoin="ORV"),
        award(day, "dee", 25),
    )
    expect(
        "coin_payouts",
        [("2024-01", "ORV", 3, 15, 75, 3, 75), ("2024-01", "USD", 1, 0, 25, None, 25)],
        **export
    )


def test_issue_crowding(expect):
    day = "2024-01-01"
    export = make_dated_export(
        award(day, "Ann", 2),
        award(day, "ann", 2, "h-01"),
        award(day, "bob", 2),
        award(day, "cy", 2),
        award("2024-02-01", "ann", 12),
        award(day, "ann", 3, "G-1"),
        award(day, "ann", 99, None),
    )
    expect(
        "issue_crowding",
        [("2024", "gas", 1, 1, 1, 100, 3), ("2024", "high", 2, 2, 3, 50, 5)],
        **export
    )
