"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from prizeledger.llm import strays, tables
from prizeledger.llm.components import find_connected_components
from prizeledger.llm.minhash import MinHash
from prizeledger.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicates,
    build_star_edges,
)
from prizeledger.llm.queries import near_duplicate_groups
from prizeledger.session import settings
from tests.llm.support import (
    DOCS_SCHEMA,
    make_docs_df,
    generate_words,
    with_clashing_columns,
)
from tests.support import frame, collect_rows, collect_sorted_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(docs):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    groups = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared):
            low, high = sorted([groups[a], groups[b]])
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in groups.items()
    )


def numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signature_match_rate_estimates_jaccard_similarity(size):
    minhash = MinHash(shingle_words=1)
    pairs = [
        (numbered_words(0, size, f"{n}-"), numbered_words(0, size * 3 // 4, f"{n}-"))
        for n in range(200)
    ]
    full_signatures, subset_signatures = (
        minhash.signatures(minhash.shingle_sets(pa.array(texts)))
        for texts in zip(*pairs)
    )
    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.75, abs=0.01
    )
    same_bucket = minhash.buckets(full_signatures) == minhash.buckets(subset_signatures)
    assert (
        same_bucket.mean() == pytest.approx(0.75**5, abs=0.02)
        and same_bucket.any(axis=1).all()
    )


def test_densification_fills_every_bin_from_one_shingle():
    (shingle_set,) = MinHash().shingle_sets(pa.array(["three short words"]))
    assert np.array_equal(np.unique(MinHash().signatures([shingle_set])), shingle_set)


def test_bucket_produces_one_star_edge_per_leaf(spark):
    rows = [(doc_id, 9, [1, 2, 100 + doc_id]) for doc_id in range(5, 1005)]
    edges_df = build_star_edges(
        frame(spark, "original long, n_shingles long, buckets array<long>", rows)
    )
    assert collect_sorted_rows(edges_df, "centre", "leaf") == [
        (5, leaf) for leaf in range(6, 1005)
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled_ids = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_ids, shuffled_ids[1:]),
        *[(999, leaf) for leaf in range(200, 300)],
    ]
    expected = {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 140), 100)}
    expected |= dict.fromkeys([*range(201, 300), 999], 200)
    assert collect_sorted_rows(
        find_connected_components(
            frame(spark, "a long, b long", [*edges, (7, 7), (1, 0)])
        )
    ) == [*expected.items()]


def test_groups_similar_leaves_when_bucket_centre_does_not_match(spark, monkeypatch):
    class SingleBucketMinHash(MinHash):
        def buckets(self, signatures):
            return np.zeros((len(signatures), 1), np.uint64)

    rng = random.Random(2)
    base_words = generate_words(1, 110)
    edited_docs = [
        [f"x{n}" if rng.random() < 0.025 else word for word in base_words]
        for n in range(60)
    ]
    shared_prefix_docs = [
        base_words[:60] + generate_words(100 + n, rng.randint(1, 40)) for n in range(60)
    ]
    sliding_windows = [numbered_words(start, start + 84) for start in range(0, 100, 10)]
    texts = [
        "the unrelated centre of all",
        *map(" ".join, edited_docs + shared_prefix_docs),
        *sliding_windows,
    ]

    monkeypatch.setattr(strays, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(
            near_duplicates(make_docs_df(spark, texts), scheme=SingleBucketMinHash())
        ) == brute_force_near_duplicates(enumerate(texts))


def test_bitmap_filter_prunes_templated_texts_just_below_threshold_without_false_negatives(
    spark, monkeypatch
):
    fetched_rows = spark.sparkContext.accumulator(0)
    original_tile_links = strays._tile_links
    monkeypatch.setattr(
        strays,
        "_tile_links",
        lambda tile, threshold: fetched_rows.add(len(tile))
        or original_tile_links(tile, threshold),
    )
    monkeypatch.setattr(strays, "BLOCK_SHINGLES", 50_000)
    rng = random.Random(3)
    template = generate_words(1, 600)
    replaced_positions = [rng.sample(range(600), 13) for _ in range(400)]
    variants = [
        [f"x{n}" if i in positions else word for i, word in enumerate(template)]
        for n, positions in enumerate(replaced_positions)
    ]
    texts = [
        *map(" ".join, variants),
        *[" ".join(words[:-3]) for words in variants[300:310]],
    ]
    expected = brute_force_near_duplicates(enumerate(texts))
    assert collect_sorted_rows(near_duplicates(make_docs_df(spark, texts))) == expected
    assert sum(
        not is_canonical for *_, is_canonical in expected
    ) >= 10 and 0 < fetched_rows.value < len(texts)


@pytest.mark.parametrize("size", [1, 31, 600])
def test_parity_bitmaps_are_compact_and_hamming_distance_is_at_most_symmetric_difference(
    size,
):
    hashes = np.random.default_rng(size).integers(-(2**63), 2**63, 2 * size)
    base_bitmap = np.frombuffer(strays.parity_bitmap(hashes[:size]), np.uint8)
    assert len(base_bitmap) <= max(8, size / 2)
    for shift in range(size + 1):
        shifted_bitmap = np.frombuffer(
            strays.parity_bitmap(hashes[shift : size + shift]), np.uint8
        )
        assert np.bitwise_count(base_bitmap ^ shifted_bitmap).sum() <= 2 * shift


EDGE_CASE_DOCS = [
    *enumerate(
        [
            None,
            None,
            "",
            " \t\r\n",
            "One two",
            " one\x0bTWO ",
            "two one",
            "one two",
            "É",
            "é",
            "a " * 900,
            "a " * 5,
            "a " * 4,
            numbered_words(0, 8),
            numbered_words(0, 7),
            numbered_words(100, 204),
            numbered_words(100, 178),
            " ".join(generate_words(1, 400_000)),
            " ".join(generate_words(1, 390_000)),
            " ".join(generate_words(1, 200_000)),
        ]
    ),
    (4, "One two"),
    (5, " one\x0bTWO "),
]


def test_edge_case_rows(spark):
    result = near_duplicates(
        with_clashing_columns(
            frame(spark, DOCS_SCHEMA, [*EDGE_CASE_DOCS, (None, "one two")])
        )
    )
    expected = brute_force_near_duplicates(EDGE_CASE_DOCS)
    assert collect_sorted_rows(result) == [
        (None, 1, None, True),
        *sorted(expected + expected[4:6]),
    ]
    assert [(row[0], row[2]) for row in expected if not row[3]] == [
        (5, 4),
        (11, 10),
        (14, 13),
        (18, 17),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    docs_df = with_clashing_columns(frame(spark, DOCS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_empty_input(spark):
    assert near_duplicates(make_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(
        collect_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(near_duplicate_groups(spark, sample_dir)) == expected
    assert not all(is_canonical for *_, is_canonical in expected)
