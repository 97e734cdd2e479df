"""Test the as-of join against a reference that replays the URL list history for each capture."""

import random
from datetime import timedelta

from prizeledger.llm.queries import get_block_verdicts_utc
from prizeledger.llm.url_lists import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from prizeledger.session import settings
from tests.llm.support import with_clashing_columns
from tests.support import frame, utc_timestamp, collect_rows, collect_sorted_rows

ENTRIES_SCHEMA = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "id long, url string, fetched_at timestamp"


def timestamp_at(hours):
    return (
        None if hours is None else utc_timestamp("1969-12-25") + timedelta(hours=hours)
    )


def make_entries_df(spark, rows):
    return frame(
        spark,
        ENTRIES_SCHEMA,
        [(*row[:3], timestamp_at(row[3]), timestamp_at(row[4])) for row in rows],
    )


def make_captures_df(spark, rows):
    return frame(
        spark,
        CAPTURES_SCHEMA,
        [
            (capture_id, url, timestamp_at(hours))
            for capture_id, (url, hours) in enumerate(rows)
        ],
    )


def test_builds_non_overlapping_validity_intervals(spark):
    rows = [
        ("Bad.example", "block", "spam", 1, None),
        ("http://bad.example./", " BLOCK", "spam", 1, None),
        ("bad.example", "remove", None, 5, None),
        ("bad.example", "block", "adult", 100, 110),
        ("bad.example", "remove", None, 100, None),
        ("bad.example", "block", None, 9000, None),
        ("bad.example/Docs/", "allow", None, 2, 2),
        (None, "block", None, 1, None),
        ("", "block", None, 1, None),
        ("a.example", None, None, 1, None),
        ("a.example", "unknown", None, 1, None),
        ("a.example", "block", None, None, None),
    ]
    intervals_df = build_validity_intervals(
        with_clashing_columns(make_entries_df(spark, rows))
    )
    assert collect_sorted_rows(
        intervals_df, "valid_from", "valid_to", "pattern", "category"
    ) == [
        (timestamp_at(1), timestamp_at(5), "bad.example/", "spam"),
        (timestamp_at(100), timestamp_at(110), "bad.example/", "adult"),
        (timestamp_at(9000), None, "bad.example/", None),
    ]


def test_classifies_interval_boundaries_and_edge_case_urls(spark):
    entries = [
        ("bad.example", "block", "spam", 10, None),
        ("bad.example", "remove", None, 20_000, None),
        ("bad.example/docs", "allow", None, 0, 500),
        ("[::1]", "block", None, 0, None),
    ]
    cases = [
        ("http://bad.example", 9.999, False),
        ("http://bad.example", 10, True),
        ("http://bad.example", 10, True),
        ("http://bad.example", 19_999.9, True),
        ("http://bad.example", 20_000, False),
        ("HTTPS://me@WWW.Bad.Example.:8080/x?y#z", 50, True),
        ("http://notbad.example/", 50, False),
        ("http://ok.example/?to=http://bad.example", 50, False),
        ("http://bad.example@ok.example/", 50, False),
        ("bad.example/docs/a", 499, False),
        ("bad.example/docs/a", 500, True),
        ("bad.example/docs2", 50, True),
        ("http://[::1]:80/", 50, True),
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 50, True),
        (None, 50, False),
        ("", 50, False),
        ("http://bad.example", None, False),
    ]
    captures_df = with_clashing_columns(
        make_captures_df(spark, [case[:2] for case in cases])
    )
    classified = classify_captures(
        captures_df, make_entries_df(spark, entries)
    ).toArrow()
    assert collect_sorted_rows(classified, "id", "blocked") == [
        (capture_id, case[2]) for capture_id, case in enumerate(cases)
    ]
    assert classified.column_names.count("pattern") == 1 and set(
        collect_rows(classified, "host", "row")
    ) == {("extra", "extra")}


def test_as_of_join_matches_reference_on_random_histories(spark):
    rng = random.Random(1)
    patterns = ["x.org/", "x.org/p", "x.org/p/q", "a.x.org/", "a.x.org/p", "y.org/"]
    entries = [
        (
            pattern,
            rng.choice(ACTIONS),
            f"entry {hour}",
            hour,
            rng.choice([None, hour + rng.randint(0, 90)]),
        )
        for pattern, change_count in zip(patterns, [300, 40, 3, 10, 25, 1])
        for hour in rng.sample(range(1000), change_count)
    ]
    hosts = ["x.org", "a.x.org", "b.a.x.org", "y.org"]
    paths = ["", "p", "p/q/r", "z"]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randint(-20, 1100))
        for _ in range(2000)
    ]

    def get_expected_verdict(host, path, hour):
        for pattern in reversed(patterns):
            domain, prefix = pattern.split("/", 1)
            history = [
                entry for entry in entries if entry[0] == pattern and entry[3] <= hour
            ]
            if history and host.endswith(domain) and path.startswith(prefix):
                _, action, category, _, expiry = max(
                    history, key=lambda entry: entry[3]
                )
                if action != "remove" and (expiry is None or hour < expiry):
                    return action == "block", pattern, category
        return False, None, None

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    ):
        captures_df = make_captures_df(
            spark, [(f"https://{host}/{path}", hour) for host, path, hour in captures]
        )
        verdicts = get_block_verdicts_utc(
            captures_df, make_entries_df(spark, entries)
        ).toArrow()
    actual = collect_sorted_rows(verdicts, "id", "blocked", "pattern", "category")
    assert actual == [
        (capture_id, *get_expected_verdict(*capture))
        for capture_id, capture in enumerate(captures)
    ]
    expected_timestamps = [
        (capture_id, timestamp_at(hour).replace(tzinfo=None))
        for capture_id, (*_, hour) in enumerate(captures)
    ]
    assert collect_sorted_rows(verdicts, "id", "fetched_at") == expected_timestamps


def test_handles_empty_inputs(spark):
    assert collect_rows(
        classify_captures(
            make_captures_df(spark, [("a.org", 1)]), make_entries_df(spark, [])
        ),
        "blocked",
    ) == [(False,)]
    assert classify_captures(
        make_captures_df(spark, []),
        make_entries_df(spark, [("a.org", "block", None, 0, None)]),
    ).isEmpty()
