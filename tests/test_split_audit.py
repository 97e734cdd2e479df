"""Tests for the award split audit on inputs too large for the session's default partition count."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from prizeledger import session
from prizeledger.operators import dealing
from prizeledger.operators.issues import award_split_audit
from tests.support import frame, collect_rows, collect_sorted_rows

AWARDS_SCHEMA = "contest string, finding string, handle_norm string, pie double, split double, slice double"


def test_audit_scales_partitions_and_stays_exact_under_contest_skew(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(dealing, "LANE_ROWS", 50)
    rng, issues = random.Random(9), defaultdict(list)
    for _ in range(3000):
        issue = rng.choice(["huge", str(rng.randrange(100))]), f"H-{rng.randrange(8)}"
        issues[issue].append(
            (
                f"h{rng.randrange(90)}",
                6.0,
                rng.choice([None, 0.0, 1.0, 2.0]),
                rng.choice([None, 3.0]),
            )
        )
    expected = []
    for issue, awards in sorted(issues.items()):
        finder_count = len({award[0] for award in awards})
        split_mismatches = sum(
            split not in (None, finder_count) for _, _, split, _ in awards
        )
        slice_mismatches = sum(
            bool(split and slice_value and slice_value != pie / split)
            for _, pie, split, slice_value in awards
        )
        if len(awards) > finder_count or split_mismatches or slice_mismatches:
            expected.append(
                (*issue, len(awards), finder_count, split_mismatches, slice_mismatches)
            )

    audit_df = award_split_audit(
        frame(
            spark,
            AWARDS_SCHEMA,
            [issue + award for issue in issues for award in issues[issue]],
        )
    )
    assert collect_sorted_rows(audit_df) == expected
    assert (
        len(set(collect_rows(audit_df.select(F.spark_partition_id().alias("task")))))
        == 30
    )
