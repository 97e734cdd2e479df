"""Test award apportionment against a Python reference that uses exact integer arithmetic."""

from collections import defaultdict

import pytest

from prizeledger.plans.audits.queries import reproduce_awards
from tests.support import assert_same_rows, query_reference_rows, collect_sorted_rows

LINES_SQL = """
    SELECT joined.contest, handle_norm, sum(greatest(money, 0)), round(sum(usd), 2)
    FROM joined JOIN trimmed_findings AS raw USING (origin, row_no) LEFT JOIN numbers ON text = raw.slice
    GROUP BY ALL
"""


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_allocates_remaining_cents_by_largest_remainder(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    contests = defaultdict(dict)
    expected = []
    for contest, handle, points, paid in query_reference_rows(data_dir, LINES_SQL):
        contests[contest][handle] = int(points.scaleb(10)), int(paid.scaleb(2))
    for contest, handle_totals in contests.items():
        total_points, pool_cents = map(sum, zip(*handle_totals.values()))
        allocations = {}
        if pool_cents >= 0 and total_points:
            allocations = {
                handle: pool_cents * points // total_points
                for handle, (points, _) in handle_totals.items()
            }
            by_remainder = sorted(
                handle_totals,
                key=lambda handle: (
                    -(pool_cents * handle_totals[handle][0] % total_points),
                    handle,
                ),
            )
            for handle in by_remainder[: pool_cents - sum(allocations.values())]:
                allocations[handle] += 1
        for handle, (points, paid) in handle_totals.items():
            allocation_and_diff = (
                (allocations[handle] / 100, (paid - allocations[handle]) / 100)
                if allocations
                else (None, None)
            )
            expected.append(
                (contest, handle, points / 10**10, paid / 100, *allocation_and_diff)
            )
    assert_same_rows(
        collect_sorted_rows(reproduce_awards(spark, data_dir)), sorted(expected)
    )
