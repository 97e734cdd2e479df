"""Test the models against brute-force references, held-out outcomes and injected synthetic cases."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from prizeledger.models import (
    aliases,
    anomalies,
    recommendations,
    returns,
    segments,
    turnout,
)
from prizeledger.operators.careers import careers
from prizeledger.operators.ledger import Ledger
from prizeledger.plans.learning import queries
from prizeledger.session import materialize, run_with_metrics
from prizeledger.sources.tables import NEXT_PREFIX, read_awards, read_ledger
from tests.support import (
    assert_same_rows,
    award,
    contest,
    query_reference_rows,
    ledger_of,
    collect_rows,
    collect_sorted_rows,
)

TEST_PERIOD_PREDICATE = (
    "month_start > (SELECT max(month_start) FROM dated) - INTERVAL 12 MONTH"
)


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_handle_strength_matches_brute_force(spark, data_dir):
    totals = query_reference_rows(
        data_dir,
        "SELECT contest, handle_norm, sum(usd)::DOUBLE FROM joined GROUP BY ALL",
    )
    entries = pd.DataFrame(totals, columns=["contest", "handle", "usd"])
    log_earnings = np.log1p(entries.usd.clip(lower=0))
    contest_counts = entries.groupby("handle").size()
    skills = contest_counts * 0.0
    for _ in range(10):
        contest_effects = (
            (log_earnings - entries.handle.map(skills))
            .groupby(entries.contest)
            .transform("mean")
        )
        skills = (log_earnings - contest_effects).groupby(entries.handle).sum() / (
            contest_counts + 1
        )
    expected = sorted(
        (handle, contest_counts[handle], math.exp(skill))
        for handle, skill in skills.items()
    )
    assert_same_rows(
        collect_sorted_rows(queries.handle_strength(spark, data_dir)), expected
    )


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    rows = collect_sorted_rows(queries.talent_segments(spark, data_dir))
    select_list = "handle_norm, span_months, active_months, greatest(total_payout_usd, 0)::DOUBLE / active_months"
    assert_same_rows(
        [row[:4] for row in rows],
        sorted(query_reference_rows(data_dir, f"SELECT {select_list} FROM careers")),
    )

    features = np.array(
        [(span, active, math.log1p(usd)) for _, span, active, usd, _ in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert (
        np.square(features[:, None] - centroids).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97
    assert (
        np.square(features - centroids[labels]).sum()
        <= 0.45 * np.square(features).sum()
    )


def test_identical_careers_share_a_segment(spark):
    ledger = ledger_of(
        spark, [contest("1")], [award("1", handle, -5) for handle in "abcdefg"]
    )
    assert set(
        collect_rows(
            segments.cluster_handles(careers(ledger.shown)),
            "usd_per_active_month",
            "segment",
        )
    ) == {(0, 0)}


def test_return_prediction(spark, data_dir, large_dir):
    rows = collect_sorted_rows(queries.return_prediction(spark, data_dir))
    outcomes_sql = f"""SELECT handle_norm, count(DISTINCT contest) FILTER (NOT tested) AS earlier, bool_or(tested)
        FROM (SELECT *, {TEST_PERIOD_PREDICATE} AS tested FROM dated) GROUP BY 1 HAVING earlier > 0"""
    assert [row[:3] for row in rows] == sorted(
        query_reference_rows(data_dir, outcomes_sql)
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    if data_dir == large_dir:
        ranks = pd.Series([row[3] for row in rows]).rank()
        returned = np.array([row[2] for row in rows])
        roc_auc = (ranks[returned].mean() - (returned.sum() + 1) / 2) / (
            ~returned
        ).sum()
        assert roc_auc >= 0.75


def test_return_prediction_works_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    run_with_metrics(session.range(1), materialize, size=F.count("*"))
    years = ["2021", "2022", "2023", "2024"]
    findings = [
        award(year, handle)
        for year in years
        for handle in ("ann", "bob", f"guest of {year}")
    ]
    ledger = ledger_of(
        session, [contest(year, f"{year}-06-01") for year in years], findings
    )
    probabilities = dict(
        collect_rows(
            returns.predict_returning_handles(ledger.dated),
            "handle_norm",
            "probability",
        )
    )
    assert (
        len(probabilities) == 5
        and 0 < probabilities["guest of 2021"] < 0.5 < probabilities["ann"] < 1
    )


def test_turnout_forecast(spark, data_dir, large_dir):
    rows = collect_sorted_rows(queries.turnout_forecast(spark, data_dir))
    select_list = (
        f"contest, count(DISTINCT handle_norm), bool_or({TEST_PERIOD_PREDICATE})"
    )
    turnouts = query_reference_rows(
        data_dir, f"SELECT {select_list} FROM dated GROUP BY contest"
    )
    assert [row[:2] for row in rows] == sorted(row[:2] for row in turnouts if row[2])
    assert all(1 <= row[2] < math.inf for row in rows)
    if data_dir == large_dir:
        baseline = median(
            handle_count
            for _, handle_count, in_test_period in turnouts
            if not in_test_period
        )
        log_mae = fmean(
            abs(math.log(predicted / actual)) for _, actual, predicted in rows
        )
        assert log_mae <= 0.6 * fmean(
            abs(math.log(baseline / actual)) for _, actual, _ in rows
        )


def brute_force_top_sponsors(data_dir):
    """Return each handle's top five recommendations by scoring every sponsor."""
    entries = query_reference_rows(
        data_dir,
        f"""SELECT DISTINCT handle_norm, coalesce(lower(league), ''), sponsor, contest
        FROM dated WHERE sponsor IS NOT NULL AND NOT {TEST_PERIOD_PREDICATE}""",
    )
    handles, leagues, sponsors, _ = (
        np.array(column, object) for column in zip(*entries)
    )
    counts = pd.crosstab(leagues, sponsors).to_numpy()
    interactions = pd.crosstab(handles, sponsors)
    shares = -(
        -counts * recommendations.SHARE_SCALE // counts.sum(axis=1, keepdims=True)
    )
    top_sponsors = {}
    for handle, league_counts, sponsor_counts in zip(
        interactions.index,
        pd.crosstab(handles, leagues).to_numpy(),
        interactions.to_numpy(),
    ):
        scores = league_counts @ shares
        order = np.lexsort([-counts.sum(axis=0) * (scores == 0), -scores])
        top_sponsors[handle] = list(
            interactions.columns[order[sponsor_counts[order] == 0][:5]]
        )
    return top_sponsors


def test_sponsor_recommendations(spark, data_dir, large_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    entries_sql = f"SELECT DISTINCT handle_norm, sponsor, {TEST_PERIOD_PREDICATE} FROM dated WHERE sponsor IS NOT NULL"
    for handle, sponsor, in_test_period in query_reference_rows(data_dir, entries_sql):
        (holdout if in_test_period else history)[handle].add(sponsor)
    for handle, position, sponsor in collect_sorted_rows(
        queries.sponsor_recommendations(spark, data_dir)
    ):
        recommended[handle].append(sponsor)
        assert position == len(recommended[handle]) and handle in history

    assert recommended == {
        handle: sponsors
        for handle, sponsors in brute_force_top_sponsors(data_dir).items()
        if sponsors
    }

    popularity = Counter(
        sponsor for seen_sponsors in history.values() for sponsor in seen_sponsors
    )
    by_popularity = sorted(
        popularity, key=lambda sponsor: (-popularity[sponsor], sponsor)
    )
    hits = baseline_hits = 0
    for handle, seen_sponsors in history.items():
        candidates = [
            sponsor for sponsor in by_popularity if sponsor not in seen_sponsors
        ]
        assert (
            len(recommended[handle])
            == len(set(recommended[handle]).intersection(candidates))
            == min(5, len(candidates))
        )
        hits += bool(holdout[handle].intersection(recommended[handle]))
        baseline_hits += bool(holdout[handle].intersection(candidates[:5]))
    if data_dir == large_dir:
        assert hits > 1.3 * baseline_hits


def test_contests_without_a_sponsor_do_not_shift_the_test_period(spark):
    start_dates = {
        "Acme": "2020-01-01",
        "Bolt": "2020-02-01",
        "Core": "2022-01-01",
        "": "2024-01-01",
    }
    contests = [
        contest(start, start, sponsor=sponsor) for sponsor, start in start_dates.items()
    ]
    ledger = ledger_of(
        spark,
        contests,
        [award(start, f"fan of {sponsor}") for sponsor, start in start_dates.items()],
    )
    recommended_df = recommendations.recommend_sponsors(ledger.dated)
    assert collect_sorted_rows(recommended_df) == [
        ("fan of acme", 1, "Bolt"),
        ("fan of bolt", 1, "Acme"),
    ]


@pytest.mark.parametrize(
    "forecast",
    [
        lambda ledger: returns.predict_returning_handles(ledger.dated).drop("returned"),
        lambda ledger: turnout.forecast_turnout(ledger.kept, ledger.contests).drop(
            "actual_handles"
        ),
        lambda ledger: recommendations.recommend_sponsors(ledger.dated),
    ],
    ids=["returns", "turnout", "recommendations"],
)
def test_holdout_awards_do_not_leak_into_forecasts(spark, sample_dir, forecast):
    ledger = read_ledger(spark, sample_dir)
    holdout_contests = [
        name
        for (name,) in query_reference_rows(
            sample_dir,
            f"SELECT DISTINCT contest FROM dated WHERE {TEST_PERIOD_PREDICATE}",
        )
    ]
    masked_handle = F.when(
        F.col("contest").isin(holdout_contests), "quorvex_bot"
    ).otherwise(F.col("handle_norm"))
    masked_ledger = Ledger(
        ledger.contests, ledger.kept.withColumn("handle_norm", masked_handle)
    )
    assert collect_sorted_rows(forecast(masked_ledger)) == [
        pytest.approx(row) for row in collect_sorted_rows(forecast(ledger))
    ]


def test_anomaly_detection_flags_exactly_the_injected_anomalies(spark):
    rng, findings = random.Random(5), []
    for contest_index in range(12):
        for severity, points in {"H": 100, "M": 30, "L": 5, "N": 0}.items():
            for split in (1, 2, 8):
                usd = 3**contest_index * points / split * rng.uniform(0.8, 1.2)
                payout_fields = {
                    "split": str(split),
                    "award": str(usd / 50),
                    "awardcoin": "ORV",
                }
                findings += [
                    award(
                        str(contest_index),
                        f"h{n}",
                        usd,
                        f"{severity}-{split}",
                        **payout_fields,
                    )
                    for n in range(split)
                ]
    findings += [
        award("0", "above_peers", 100, "H-8", split="8"),
        award("9", "below_peers", 100_000, "H-1", split="1"),
        award("1", "coin_rate", 90, "M-1", split="1", award="90", awardcoin="orv"),
        award("2", "negative", -270, None),
        award("3", "unpaid", 0, "H-2", split="2"),
        award("3", "unreadable", "n/a", "H-2", split="2"),
        award("12", "without peers", 10**9, "L-1", split="junk"),
    ]
    flagged_df = anomalies.detect_award_anomalies(
        ledger_of(spark, [contest(str(n)) for n in range(13)], findings).joined
    )
    reasons = ["above_peers", "below_peers", "coin_rate", "negative", "unpaid"]
    assert collect_sorted_rows(flagged_df, "handle", "reasons") == [
        (reason, [reason]) for reason in reasons
    ]


def test_award_anomalies_match_outliers_derived_from_held_out_points(spark, sample_dir):
    deviation_sql = """SELECT row_no, abs(ln(usd / slice / median(usd / slice) OVER (PARTITION BY contest)))
        FROM joined WHERE usd > 0 AND slice > 0"""
    deviations = dict(query_reference_rows(sample_dir, deviation_sql))
    flagged = {
        row_no
        for (row_no,) in collect_rows(
            queries.unusual_awards(spark, sample_dir), "row_no"
        )
    } & deviations.keys()
    assert fmean(deviations[row_no] > math.log(2) for row_no in flagged) >= 0.9
    assert (
        fmean(
            row_no in flagged
            for row_no in deviations
            if deviations[row_no] > math.log(5)
        )
        >= 0.9
    )


def test_alias_resolution_links_renames_spelling_variants_and_second_accounts(spark):
    def make_awards(handle, first_issue):
        return [award("1", handle, 10, f"H-{first_issue + n}") for n in range(3)]

    lookalikes = [
        award("2", handle)
        for handle in ("ann1", "ann2", "__", "--", "🦉", "🐈", "salt", "s")
    ]
    lookalikes += [*make_awards("team", 50), *make_awards("team_new", 52)]
    unchanged = [
        *lookalikes,
        *make_awards("team-a", 20),
        *make_awards("team-b", 20),
        *make_awards("José.R", 30),
        award("2", "stays"),
    ]
    prior = [
        *unchanged,
        *make_awards("caterpillar", 0),
        *make_awards("withdrawn", 10),
        *make_awards("stays", 40),
    ]
    current = [
        *unchanged,
        *make_awards("moth", 0),
        award("1", "Moth_alt", 5, "H-1"),
        award("2", "jose r"),
    ]
    current += make_awards("heir", 40)
    contests = [contest("1", "2021-05-01"), contest("2", "2023-01-01")]
    ledger = ledger_of(spark, contests, current)
    resolved_df = aliases.resolve_handle_aliases(
        ledger_of(spark, contests, prior).kept, ledger.kept, ledger.contests
    )

    rows = collect_sorted_rows(resolved_df)
    assert [row[0] for row in rows] == sorted(
        {row["handle"].lower() for row in prior + current}
    )
    assert [row for row in rows if row[0] != row[1] or row[2] > 1] == [
        ("caterpillar", "moth", 3, 4, 35, "2021-05", "2021-05", ["renamed"]),
        ("jose r", "josé.r", 2, 4, 31, "2021-05", "2023-01", ["spelling"]),
        ("josé.r", "josé.r", 2, 4, 31, "2021-05", "2023-01", ["spelling"]),
        ("moth", "moth", 3, 4, 35, "2021-05", "2021-05", ["renamed", "second_account"]),
        ("moth_alt", "moth", 3, 4, 35, "2021-05", "2021-05", ["second_account"]),
    ]


def test_alias_resolution_precision_and_recall_on_injected_accounts(spark, sample_dir):
    rng = random.Random(7)
    awards_by_handle = defaultdict(list)
    rows = query_reference_rows(
        sample_dir,
        "SELECT contest, handle_norm, usd, finding FROM kept ORDER BY row_no",
    )
    for row in rows:
        awards_by_handle[row[1]].append(row)

    def copy_with_noise(target_handle, awards):
        return [
            award(contest, target_handle, usd * rng.choice([1] * 19 + [2]), finding)
            for contest, _, usd, finding in awards
        ]

    current, true_pairs = [], set()
    for index, (handle, awards) in enumerate(awards_by_handle.items()):
        scenario = rng.choice(
            ["renamed", "doubled", "imitated", "teammate", "gone", *["same"] * 10]
        )
        scenario = scenario if len(awards) >= 4 else "same"
        similar_handle = f"{handle}_{rng.choice(['alt', 'new', '2', 'team'])}"
        if scenario == "renamed":
            current += copy_with_noise(
                f"fresh{index}",
                [row for row in awards if rng.random() < 0.95] + rng.sample(rows, 2),
            )
            true_pairs.add(frozenset([handle, f"fresh{index}"]))
        elif scenario != "gone":
            current += copy_with_noise(handle, awards)
        if scenario == "doubled":
            current += copy_with_noise(
                similar_handle, rng.sample(awards, 4) + rng.sample(rows, 1)
            )
            true_pairs.add(frozenset([handle, similar_handle]))
        elif scenario == "imitated":
            current += copy_with_noise(
                similar_handle, rng.sample(awards, 1) + rng.sample(rows, 4)
            )
        elif scenario == "teammate":
            current += copy_with_noise(f"mate{index}", rng.sample(awards, 4))

    prior_ledger = ledger_of(spark, [], [award(*row) for row in rows])
    current_ledger = ledger_of(spark, [], current)
    groups = defaultdict(list)
    for handle, auditor, *_ in collect_rows(
        aliases.resolve_handle_aliases(
            prior_ledger.kept, current_ledger.kept, current_ledger.contests
        )
    ):
        groups[auditor].append(handle)
    predicted_pairs = {
        frozenset(pair) for group in groups.values() for pair in combinations(group, 2)
    }
    assert len(true_pairs) > 50
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs) and len(
        predicted_pairs & true_pairs
    ) >= 0.9 * len(true_pairs)


def test_aliases_merge_across_two_renames_with_totals_from_latest_export(expect):
    def make_awards(handle):
        return [
            award("1", handle, "0.004", "H-1"),
            award("2", handle, 10, "H-2"),
            award("undated", handle, 99),
        ]

    contests = [
        contest("1", "2021-05-01"),
        contest("2", "2023-01-01"),
        contest("undated", "soon"),
    ]
    unchanged = [award("1", "stays", 7, "M-9")]
    latest = [
        *make_awards("Moth"),
        award("1", "moth_alt", "0.004", "h-1"),
        award("2", "new", 3, "M-1"),
        *unchanged,
        *unchanged,
    ]
    merged_stats = (10.01, "2021-05", "2023-01", 2)
    empty_stats = (0.0, 0.0, None, None, 0)
    expect(
        "resolve_handle_aliases",
        [
            ("gone", "gone", *empty_stats),
            ("larva", "larva", 0.0, *merged_stats),
            ("moth", "larva", 10.0, *merged_stats),
            ("moth_alt", "larva", 0.0, *merged_stats),
            ("new", "new", 3.0, 3.0, "2023-01", "2023-01", 1),
            ("once", "new", 0.0, 3.0, "2023-01", "2023-01", 1),
            ("pupa", "larva", 0.0, *merged_stats),
            ("stays", "stays", 19.0, 19.0, "2021-05", "2021-05", 1),
        ],
        contests=contests,
        prior_findings=make_awards("larva"),
        findings=[
            *make_awards("pupa"),
            award("2", "once", 3, "M-1"),
            award("1", "gone", 5, "M-2"),
            *unchanged,
        ],
        next_findings=[*latest, award("1", "stays", 5, "M-2")],
    )


def test_next_export_aliases_preserve_award_count_and_match_issue_overlap(
    spark, sample_dir
):
    exports = [read_awards(spark, sample_dir, prefix) for prefix in ("", NEXT_PREFIX)]
    awards = [
        collect_rows(export_df, "handle_norm", "contest", "finding")
        for export_df in exports
    ]
    before, after = defaultdict(set), defaultdict(set)
    for issues, rows in zip((before, after), awards):
        for handle, contest_id, finding in rows:
            issues[handle] |= {(contest_id, finding.upper())} if finding else set()

    def jaccard_key(old, new):
        return len(before[old] & after[new]) / (len(before[old] | after[new]) or 1), new

    # Compare every removed handle with every new one. The best match is a rename if they share most of their issues.
    best_matches = [
        (old, max(jaccard_key(old, new) for new in after.keys() - before)[1])
        for old in before.keys() - after
    ]
    renames = [
        (a, b)
        for a, b in best_matches
        if 2 * len(before[a] & after[b]) > max(len(before[a]), len(after[b]), 2)
    ]
    rows = collect_rows(
        queries.next_export_aliases(spark, sample_dir),
        "handle_norm",
        "auditor",
        "auditor_findings",
    )
    auditors = {handle: auditor for handle, auditor, _ in rows}
    assert sum(finding_count for _, finding_count in {row[1:] for row in rows}) == len(
        awards[1]
    )
    assert len(renames) > 40 and sum(
        auditors[old] == auditors[new] for old, new in renames
    ) >= 0.95 * len(renames)

    linked_handles = [old for old in before.keys() - after if auditors[old] != old]
    assert all(
        2 * len(before[old] & after[auditors[old]]) > len(before[old])
        for old in linked_handles
    )
