"""Test leaderboard history against a brute-force monthly ranking."""

import random
from collections import Counter
from decimal import Decimal

from prizeledger.operators.rankings import leaderboard_history
from tests.support import frame, count_shuffled_rows, collect_sorted_rows

AWARDS_SCHEMA = "handle string, month string, award_usd decimal(28, 10)"
MONTHS = [f"{year}-{month:02d}" for year in range(2020, 2025) for month in range(1, 12)]


def test_ranks_match_brute_force_with_large_ties_and_decreasing_totals(spark):
    rng = random.Random(8)
    amounts = [
        Decimal(rng.choice([0, 0, 0, 5, rng.randrange(-20, 60)])) for _ in range(600)
    ]
    awards = [(f"h{rng.randrange(300)}", rng.choice(MONTHS), usd) for usd in amounts]
    totals = Counter()
    report_counts = Counter()
    best_ranks = {}
    expected = []
    for month in sorted({month for _, month, _ in awards}):
        for handle, _, usd in [award for award in awards if award[1] == month]:
            totals[handle] += usd
            report_counts[handle] += 1
        for handle, usd in totals.items():
            rank = 1 + sum(other_usd > usd for other_usd in totals.values())
            best_ranks[handle] = min(rank, best_ranks.get(handle, rank))
            expected.append(
                (month, handle, usd, report_counts[handle], rank, best_ranks[handle])
            )
    assert collect_sorted_rows(
        leaderboard_history(frame(spark, AWARDS_SCHEMA, awards))
    ) == sorted(expected)


def test_rows_for_inactive_months_are_not_shuffled(spark):
    awards = [(f"h{n}", MONTHS[0], Decimal(n)) for n in range(1000)] + [
        ("ann", month, Decimal(1)) for month in MONTHS
    ]
    history_df = leaderboard_history(frame(spark, AWARDS_SCHEMA, awards))
    assert (
        history_df.count() == 1001 * len(MONTHS) > 4 * count_shuffled_rows(history_df)
    )
