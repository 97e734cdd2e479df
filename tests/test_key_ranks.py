"""Test bitmap-based dense ID assignment against a plain sort of the keys."""

import random
import re

import pytest

from prizeledger.operators import key_ranks
from prizeledger.operators.key_ranks import KeyRanks
from prizeledger.session import materialize, settings
from tests.support import final_adaptive_plan, frame, collect_rows, collect_sorted_rows

KEY_CASES = {
    "none": [],
    "full words with gaps between": [*range(-64, 128), 191, 192, *range(1000, 1100, 3)],
    "scattered": random.Random(1).sample(range(1 << 30), 500),
    "whole range": [
        -(2**63),
        -1,
        0,
        *[2**bits + offset for bits in range(2, 63) for offset in (-1, 0)],
        2**63 - 1,
    ],
}


def build_key_ranks(spark, keys):
    df = frame(
        spark,
        "key long, place int",
        [(key, position) for position, key in enumerate(reversed(keys))],
    )
    return df, KeyRanks.of(df, "key", max(keys, default=0) - min(keys, default=0))


@pytest.mark.parametrize("case", KEY_CASES)
def test_ids_match_sort_order(spark, case):
    df, ranks = build_key_ranks(spark, KEY_CASES[case])
    numbered_df = ranks.numbered(df)
    assert ranks.words is not None and numbered_df.columns == ["key", "place", "id"]
    assert collect_sorted_rows(numbered_df, "id", "key") == list(
        enumerate(sorted(KEY_CASES[case]), 1)
    )


def test_duplicate_keys_get_unique_ids(spark):
    keys = [3, 5, 5, 5, 70, 70, 900]
    df, ranks = build_key_ranks(spark, keys)
    assert collect_sorted_rows(ranks.numbered(df), "id", "key") == list(
        enumerate(keys, 1)
    )


def test_small_bitmap_avoids_shuffle_and_ids_are_correct_without_broadcast(spark):
    df = materialize(
        spark.range(64_000)
        .where("id % 10 != 0")
        .selectExpr("id AS key", "sha1(string(id)) AS wide")
    )
    ranks = KeyRanks.of(df, "key", 64_000)
    assert ranks.words.count() == 1_000
    assert not re.search(
        r"\bExchange|Sort|Window", final_adaptive_plan(ranks.numbered(df))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in final_adaptive_plan(joined_df := ranks.numbered(df))
        assert all(
            dense_id == key - key // 10
            for key, dense_id in collect_rows(joined_df, "key", "id")
        )


@pytest.mark.parametrize("case", [case for case in KEY_CASES if KEY_CASES[case]])
def test_paging_avoids_shuffle_when_bitmap_is_too_large_to_broadcast(
    spark, monkeypatch, case
):
    monkeypatch.setattr(key_ranks, "UNPAGED_WORDS", 0)
    df, ranks = build_key_ranks(spark, KEY_CASES[case])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            r"\bExchange|Sort|Window",
            final_adaptive_plan(numbered_df := ranks.numbered(df)),
        )
    assert numbered_df.columns == ["key", "place", "id"]
    assert collect_sorted_rows(numbered_df, "id", "key") == list(
        enumerate(sorted(KEY_CASES[case]), 1)
    )


def test_pages_are_not_broadcast_above_limit(spark, monkeypatch):
    monkeypatch.setattr(key_ranks, "UNPAGED_WORDS", 0)
    monkeypatch.setattr(key_ranks, "BROADCAST_PAGES", 10)
    assert build_key_ranks(spark, KEY_CASES["scattered"])[1].pages is None
