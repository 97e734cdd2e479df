"""Test pruned nearest-neighbour search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from prizeledger.llm import search
from prizeledger.llm.queries import nearest_vectors, load_reference_sql
from prizeledger.llm.search import (
    METRICS,
    Block,
    BlockSearch,
    nearest,
    quantize,
    prune_by_bounds,
)
from tests.llm.support import run_reference_sql, with_clashing_columns
from tests.support import frame, collect_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries, candidates, k, metric):
    sign = 1 if metric == "squared_distance" else -1
    neighbours = []
    for query_id, query in queries:
        scores = [
            (
                sum(
                    (a - b) ** 2 if sign > 0 else -a * b for a, b in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, sign * key)
            for rank, (key, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def make_vector_table(vectors):
    return pa.table({"vec_id": range(len(vectors)), "vector": vectors.tolist()})


@pytest.mark.parametrize("metric", METRICS)
def test_block_search_is_exact_with_many_ties(spark, metric):
    vectors = np.random.default_rng(1).integers(-2, 3, (900, 7))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result_df = nearest(
        frame(spark, VECTORS_SCHEMA, rows[::5]),
        frame(spark, VECTORS_SCHEMA, rows),
        6,
        metric,
        block_values=1000,
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(rows[::5], rows, 6, metric)


def test_block_search_is_exact_across_multiple_strips():
    vectors = np.random.default_rng(2).integers(-50, 50, (2600, 33)).cumsum(axis=1)
    actual = BlockSearch(
        make_vector_table(vectors), 3, by_distance=False, exclude_self=False
    ).best(make_vector_table(vectors[:300]))
    expected = np.argsort(-vectors[:300] @ vectors.T, axis=1, kind="stable")[:, :3]
    assert actual["vec_id"].to_pylist() == expected.ravel().tolist()


def test_bounds_tighten_and_prune_most_pairs_of_smooth_vectors():
    vectors = np.random.default_rng(3).integers(-50, 50, (500, 64)).cumsum(axis=1)
    block = Block.of(make_vector_table(vectors), 64)
    distances = [
        ((level[:20, None] - level) ** 2).sum(axis=2)
        for level in [*block.levels, vectors]
    ]
    assert len(block.levels) == 4 and (np.diff(distances, axis=0) > -1e-3).all()
    kth_distance = np.sort(distances[-1], axis=1)[:, 9]
    candidate_mask = prune_by_bounds(
        block[:20], block, -kth_distance.astype(float), by_distance=True
    )
    assert (
        candidate_mask[distances[-1] <= kth_distance[:, None]].all()
        and candidate_mask.mean() < 0.05
    )


def test_first_block_thresholds_prune_exact_scoring_in_other_blocks(spark, monkeypatch):
    scored_pairs = spark.sparkContext.accumulator(0)
    original_fn = search._exact_merits
    monkeypatch.setattr(
        search,
        "_exact_merits",
        lambda *args: scored_pairs.add(len(args[2])) or original_fn(*args),
    )
    rows = list(
        enumerate(
            np.random.default_rng(4)
            .integers(-50, 50, (2000, 16))
            .cumsum(axis=1)
            .tolist()
        )
    )
    queries_df = frame(spark, VECTORS_SCHEMA, rows[::100])
    candidates_df = frame(spark, VECTORS_SCHEMA, rows)
    result_df = nearest(
        queries_df, candidates_df, 3, "squared_distance", block_values=1700
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(
        rows[::100], rows, 3, "squared_distance"
    )
    assert 0 < scored_pairs.value < 0.08 * 20 * 2000


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [9, 9]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [1, 1]),
        (6, [2**60 + 1, 0, 5]),
        (7, [-(2**62), 0]),
    ]
    vectors_df = with_clashing_columns(frame(spark, VECTORS_SCHEMA, rows))
    assert collect_sorted_rows(
        nearest(vectors_df.where("vec_id IN (1, 4, 6)"), vectors_df)
    ) == [
        (1, 1, 6, 2**60 + 1),
        (1, 2, 2, 3),
        (1, 3, 3, 0),
        (1, 4, 7, -(2**62)),
        (6, 1, 2, 3 * 2**60 + 3),
        (6, 2, 1, 2**60 + 1),
        (6, 3, 3, 0),
        (6, 4, 7, 1 - 2**63),
    ]


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [[0.5, -0.0001], [math.nan], [math.inf], [-math.inf], [1.0, None], None, []]
    embeddings_df = frame(spark, "embedding array<float>", [(row,) for row in rows])
    vectors = [
        vector
        for (vector,) in collect_rows(
            embeddings_df.select(quantize("embedding").alias("vector"))
        )
    ]
    assert vectors == [[512, -1], None, None, None, None, None, []]


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    single_df = frame(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    assert (
        nearest(single_df, empty_df).collect()
        == nearest(empty_df, single_df).collect()
        == nearest(single_df, single_df).collect()
        == []
    )


def test_query_matches_reference_sql_and_brute_force(spark, sample_dir):
    actual = nearest_vectors(spark, sample_dir).toArrow()
    expected = run_reference_sql(sample_dir, load_reference_sql(nearest_vectors))
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert (
        collect_sorted_rows(actual) == collect_sorted_rows(expected)
        and actual.num_rows > 0
    )
    embeddings = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    assert collect_sorted_rows(actual) == brute_force_knn(
        [row for row in vectors if row[0] % 100 == 0], vectors, 10, METRICS[0]
    )
