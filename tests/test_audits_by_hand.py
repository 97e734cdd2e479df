"""Test audits, feed analyses and stored listings on small exports against hand-computed results."""

from datetime import date, timedelta

from tests.support import award, contest, utc_timestamp


def timestamp_at(hours):
    return (
        None if hours is None else utc_timestamp("2026-03-01") + timedelta(hours=hours)
    )


def make_message(message_id, published_hour, received_hour, row):
    return {
        "message_id": message_id,
        "published_at": timestamp_at(published_hour),
        "received_at": timestamp_at(received_hour),
        **row,
    }


def test_population_funnel(expect):
    contests = [
        contest("all"),
        contest("old", "2019-12-31"),
        contest("untitled", title=" "),
        contest("undated", "?"),
    ]
    findings = [
        award("all", "Ann", 1),
        award("old", "ann", 2),
        award("untitled", "bob", 4),
        award("undated", "cy", 8),
        award("orphan", "dee", 16),
        award(" ", "eve", 32),
    ]
    expected = [
        ("dated", 3, 3, 2, 7),
        ("eligible", 2, 2, 2, 5),
        ("joined", 4, 4, 3, 15),
        ("kept", 5, 5, 4, 31),
        ("raw", 6, 5, 5, 63),
        ("shown", 2, 2, 1, 3),
    ]
    expect("population_funnel", expected, contests=contests, findings=findings)


def test_export_column_profile(expect):
    contests = [
        {"contestid": " 7", "start_time": "soon", "title": "🦉🦉"},
        {"contestid": "\t", "start_time": "2024-01-01"},
    ]
    findings = [
        {"handle": "Ann", "awardusd": "$5"},
        {"handle": "ann", "awardusd": "1,000 "},
        {"handle": "ann\xa0"},
    ]
    explicit_profiles = [
        ("contests", "contestid", 2, 1, 1, None, 1, 1),
        ("contests", "start_time", 2, 0, 0, 1, 2, 10),
        ("contests", "title", 2, 1, 0, None, 1, 2),
        ("contests", "end_time", 2, 2, 0, 0, 0, 0),
        ("findings", "handle", 3, 0, 1, None, 2, 3),
        ("findings", "awardusd", 3, 1, 1, 1, 2, 5),
    ]
    text_columns = "sponsor details amount repo findingsrepo hide league".split()
    blank_profiles = [
        *[("contests", name, 2, 2, 0, None, 0, 0) for name in text_columns],
        *[
            ("findings", name, 3, 3, 0, None, 0, 0)
            for name in "contest finding risk awardcoin".split()
        ],
        *[
            ("findings", name, 3, 3, 0, 0, 0, 0)
            for name in "score pie split slice award".split()
        ],
    ]
    expect(
        "export_column_profile",
        sorted(explicit_profiles + blank_profiles),
        contests=contests,
        findings=findings,
    )


PRIOR_AND_CURRENT_EXPORTS = {
    "prior_contests": [contest("1", league="gold"), contest("gone")],
    "contests": [contest(" 1", sponsor="Bolt", hide=" "), contest("2"), contest("3")],
    "prior_findings": [
        award("1", "ann", "1,000"),
        award("1", "bob", 6, None),
        award("1", "cy", 6),
        award("1", "Dee", 2),
    ],
    "findings": [
        award("1", " ann", "1e3"),
        award("1", "bob", 3, " "),
        award("1", "bob", 3, None),
        award("1", "cy", 1000),
        award("1", "dee", 2),
    ],
}


def test_findings_diff(expect):
    expected = [
        ("1", "Dee", "H-01", "removed", 1, 0, 2, 0),
        ("1", "bob", "", "changed", 1, 2, 6, 6),
        ("1", "cy", "H-01", "changed", 1, 1, 6, 1000),
        ("1", "dee", "H-01", "added", 0, 1, 0, 2),
    ]
    expect("findings_diff", expected, **PRIOR_AND_CURRENT_EXPORTS)


def test_leaderboard_movement(expect):
    expected = [
        ("Dee", 2, None, 4, None, None),
        ("ann", 1000, 1000, 1, 1, 0),
        ("bob", 6, 6, 2, 3, -1),
        ("cy", 6, 1000, 2, 1, 1),
        ("dee", None, 2, None, 4, None),
    ]
    expect("leaderboard_movement", expected, **PRIOR_AND_CURRENT_EXPORTS)


def test_contests_diff(expect):
    expected = [
        ("1", "update", "league", "gold", None),
        ("1", "update", "repo", "https://example.org/x/1", "https://example.org/x/ 1"),
        ("1", "update", "sponsor", "Acme", "Bolt"),
        ("1", "update", "title", "Contest 1", "Contest  1"),
        ("2", "insert", None, None, None),
        ("3", "insert", None, None, None),
        ("gone", "delete", None, None, None),
    ]
    expect("contests_diff", expected, **PRIOR_AND_CURRENT_EXPORTS)


def test_orphan_contests_suggests_only_unambiguous_matches(expect):
    findings = [
        award("7", "ann", 99),
        award("07", "Ann", 1),
        award("07", "ann", 2),
        award("7.0", "bob", 4),
        award("12B", "ann", 8),
        award("008", "ann", 16),
        award("70", "ann", 32),
    ]
    expected = [
        ("008", 16, 1, 1, None),
        ("07", 3, 2, 1, "7"),
        ("12B", 8, 1, 1, "12b"),
        ("7.0", 4, 1, 1, "7"),
        ("70", 32, 1, 1, None),
    ]
    expect(
        "orphan_contests",
        expected,
        contests=[contest(contestid) for contestid in ("7", "12b", "8", "08")],
        findings=findings,
    )


def test_leaderboard_reconciliation(expect):
    findings = [
        award("1", "ann", 1),
        award("1", "Ann", 2),
        award("1", "bob", "0.005"),
        award("2", "bob", "0.005"),
        award("1", "cy", 3),
        award("2", "cy", 3),
    ]
    expected = [("ann", ["Ann", "ann"], 3, 3, 0), ("bob", ["bob"], 0.01, 0.02, 0.01)]
    expect(
        "leaderboard_reconciliation",
        expected,
        contests=[contest("1"), contest("2")],
        findings=findings,
    )


def test_prize_pools_match_between_99_and_101_percent_inclusive(expect):
    payouts = {"a": "98.99", "b": 99, "c": 101, "d": "101.01", "e": 5, "f": 5}
    pools = {**dict.fromkeys("abcdg", "$100k"), "e": "$0", "f": "17 ORV"}
    expected = [
        ("a", 100, 1, 98.99, 0.9899, "under"),
        ("b", 100, 1, 99, 0.99, "matched"),
        ("c", 100, 1, 101, 1.01, "matched"),
        ("d", 100, 1, 101.01, 1.0101, "over"),
        ("e", 0, 1, 5, None, "no_pool"),
        ("f", None, 1, 5, None, "no_pool"),
        ("g", 100, 0, 0, 0, "no_findings"),
    ]
    contests = [
        contest(contestid, amount=amount) for contestid, amount in pools.items()
    ]
    findings = [award(contestid, "ann", usd) for contestid, usd in payouts.items()]
    expect("prize_pool_reconciliation", expected, contests=contests, findings=findings)


def test_reproduced_awards_sum_exactly_to_total_paid(expect):
    findings = [
        award("tie", "B", 1, slice="1"),
        award("tie", "a", 0, slice="1"),
        award("tie", "c", 0, slice="1"),
        award("tie", "d", 0, slice="-4"),
        award("rest", "a", "0.05", slice="1"),
        award("rest", "b", "0.05", slice="2"),
        award("vast", "a", "9e17", slice="1e17"),
        award("vast", "b", 0, slice="8e17"),
        award("debt", "a", -1, slice="1"),
        award("zero", "a", 1, slice="n/a"),
        award("orphan", "a", 1, slice="1"),
    ]
    expected = [
        ("debt", "a", 1, -1, None, None),
        ("rest", "a", 1, 0.05, 0.03, 0.02),
        ("rest", "b", 2, 0.05, 0.07, -0.02),
        ("tie", "a", 1, 0, 0.34, -0.34),
        ("tie", "b", 1, 1, 0.33, 0.67),
        ("tie", "c", 1, 0, 0.33, -0.33),
        ("tie", "d", 0, 0, 0, 0),
        ("vast", "a", 1e17, 9e17, 1e17, 8e17),
        ("vast", "b", 8e17, 0, 8e17, -8e17),
        ("zero", "a", 0, 1, None, None),
    ]
    contests = [
        contest(contestid) for contestid in ("tie", "rest", "vast", "debt", "zero")
    ]
    expect("reproduce_awards", expected, contests=contests, findings=findings)


CONTEST_MESSAGES = [
    make_message(4, 20, 21, contest("1", title="A")),
    make_message(1, 10, 30, contest("1", title="A")),
    make_message(1, 10, 31, contest("1", title="A later copy")),
    make_message(2, 15, 32, contest("1", title=" A ")),
    make_message(3, 20, 45, contest("1", title="B")),
    make_message(5, None, 46, contest("1", title="Undated")),
]


AWARD_MESSAGES = [
    make_message(1, 9, 33, award("1", "ann")),
    make_message(2, 10, 9, award("1", "ann")),
    make_message(3, 20, 22, award("1", "ann")),
    make_message(4, 20, 23, award("unknown", "ann")),
    make_message(5, None, 23, award("1", "ann")),
]
