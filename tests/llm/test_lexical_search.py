"""Test reverse BM25 search against brute-force scoring of every item-document pair, using synthetic texts."""

import math
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prizeledger.llm import lexical_search
from prizeledger.llm.lexical_search import Bm25, TopKHeaps, search_top_documents
from prizeledger.llm.queries import load_reference_sql, ranked_documents
from tests.llm.support import (
    DOCS_SCHEMA,
    run_reference_sql,
    generate_words,
    with_clashing_columns,
)
from tests.support import frame, collect_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def count_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def brute_force_search(items, docs, k=10):
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    n_docs = len(doc_terms)
    total_length = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    norms = [25 + 75 * terms.total() * n_docs // total_length for _, terms in doc_terms]
    ranked = []
    for item_id, text in items:
        weights = {
            term: query_tf
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            for term, query_tf in count_terms(text).items()
        }
        scores = [
            (
                -sum(
                    weight * (10**9 * tf[term] // (1000 * tf[term] + 8 * norm))
                    for term, weight in weights.items()
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(doc_terms, norms)
            if doc_id is not None
        ]
        ranked += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
            if score
        ]
    return sorted(ranked)


@pytest.mark.parametrize("block_bytes", [150, lexical_search.BLOCK_BYTES])
def test_ranking_matches_brute_force_regardless_of_partitioning(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(lexical_search, "_STRIP_CELLS", 500)
    syllables = ["ba", "Ke", "É", "é", "7"]
    docs = [(n, " ".join(generate_words(n, n % 40, syllables))) for n in range(300)]
    docs += [(n, "a tie, a TIE") for n in range(1000, 900, -1)]
    docs += [
        (-1, None),
        (-2, ""),
        (-3, "?!"),
        (None, "a tie"),
        docs[7],
        (2**63 - 1, "x_y z 猫"),
        (-(2**63), "猫"),
    ]
    docs += [(-4, "Ke ba-ba " * 100_000)]
    items = [(n, ".".join(generate_words(-n, 9, syllables))) for n in range(1, 9)]
    items += [
        (20, "tie tie A"),
        (21, None),
        (22, ""),
        (23, "unheard"),
        (24, "y z,猫"),
        (25, docs[7][1]),
    ]

    input_dfs = [
        with_clashing_columns(frame(spark, *table)).repartition(5)
        for table in [(ITEMS_SCHEMA, items), (DOCS_SCHEMA, docs)]
    ]
    result = search_top_documents(*input_dfs, k=4, block_bytes=block_bytes)
    assert (
        result.schema.simpleString()
        == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    )
    assert collect_sorted_rows(result) == brute_force_search(items, docs, k=4)


def test_merges_rows_by_item_id_and_supports_string_ids(spark):
    items_df = frame(
        spark,
        "item_id string, text string",
        [("q", "red"), ("q", "red"), ("q", "fox"), (None, "red")],
    )
    docs = [(1, "red fox"), (2, "red"), (3, "dog")]
    assert collect_sorted_rows(
        search_top_documents(items_df, frame(spark, DOCS_SCHEMA, docs))
    ) == brute_force_search([("q", "red fox")], docs)


@pytest.mark.parametrize(
    ("items", "docs"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_empty_or_null_input_returns_no_results(spark, items, docs):
    assert (
        search_top_documents(
            frame(spark, ITEMS_SCHEMA, items), frame(spark, DOCS_SCHEMA, docs)
        ).collect()
        == []
    )


def test_heaps_keep_only_top_k_regardless_of_input_order():
    rng = random.Random(1)
    doc_ids = np.array(rng.sample(range(5000), 5000))
    scores = np.array([[rng.randrange(4), rng.randrange(10**6), 0] for _ in doc_ids])
    heaps = TopKHeaps(np.arange(3), 5)
    for batch in np.array_split(np.arange(5000), [1, 3, 50, 2000]):
        heaps.offer(doc_ids[batch], scores[batch])
    expected = [
        (item, doc_id, -score)
        for item in (0, 1)
        for score, doc_id in sorted(zip(-scores[:, item], doc_ids))[:5]
    ]
    assert sorted(zip(*heaps.contents().to_pydict().values())) == sorted(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(
                st.sampled_from([-(2**63), -1, 0, 1, 2, 2**63 - 1]), st.integers(0, 3)
            ),
            max_size=8,
        )
    ),
    st.integers(1, 4),
)
def test_heaps_match_full_sort_with_ties_duplicates_and_extreme_ids(batches, k):
    heaps = TopKHeaps(np.arange(1), k)
    for batch in batches:
        candidates = np.array(batch, np.int64).reshape(-1, 2)
        heaps.offer(candidates[:, 0], candidates[:, 1:])
    expected = sorted(
        (-score, doc_id) for batch in batches for doc_id, score in batch if score
    )[:k]
    assert (
        sorted((-row["score"], row["doc_id"]) for row in heaps.contents().to_pylist())
        == expected
    )


def test_tied_scores_require_few_heap_operations(monkeypatch):
    heapq_spy = Mock(wraps=lexical_search.heapq)
    monkeypatch.setattr(lexical_search, "heapq", heapq_spy)
    heaps = TopKHeaps(np.arange(20), 5)
    for doc_ids in np.split(np.random.default_rng(1).permutation(50_000), 100):
        heaps.offer(doc_ids, np.full((len(doc_ids), 20), 7))
    assert Counter(heaps.contents()["doc_id"].to_pylist()) == dict.fromkeys(
        range(5), 20
    )
    assert len(heapq_spy.method_calls) < 20 * 50


def test_length_norm_avoids_int64_overflow_on_large_corpus(spark):
    lengths_df = spark.range(10**9, 10**9 + 1)
    assert collect_rows(
        lengths_df.select(Bm25().length_norm(lengths_df.id, 10**11, 10**14))
    ) == [(25 + 75 * 10**6,)]


def test_query_matches_brute_force_and_reference_sql(spark, sample_dir):
    actual = collect_sorted_rows(ranked_documents(spark, sample_dir))
    items = collect_rows(
        spark.read.parquet(f"{sample_dir}/benchmark.parquet"), "item_id", "text"
    )
    docs = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert (
        actual
        == brute_force_search(items, docs)
        == collect_sorted_rows(
            run_reference_sql(sample_dir, load_reference_sql(ranked_documents))
        )
    )
    assert len(actual) == 10 * len(items)
