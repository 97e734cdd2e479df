"""Test that shards have exact sizes, contiguous slots, and the distribution of a uniform random permutation."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from prizeledger.llm import queries
from prizeledger.llm.queries import document_shards
from prizeledger.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    sample_hypergeometric,
    assign_source_partitions,
    write_shards,
)
from tests.llm.support import DOCS_SCHEMA, with_clashing_columns
from tests.support import frame, physical_plan, collect_rows, collect_sorted_rows


def expected_shard_positions(total, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(total))


def draws(spark, num_samples, marked, total, taken):
    params = [F.lit(value).cast("long") for value in (marked, total, taken)]
    return np.array(
        collect_rows(
            spark.range(num_samples).select(
                sample_hypergeometric(*params, F.col("id")).alias("k")
            )
        )
    )[:, 0]


def test_samples_follow_hypergeometric_distribution(spark):
    observed = Counter(draws(spark, 20_000, marked=12, total=20, taken=11).tolist())
    expected = {
        k: 20_000 * math.comb(12, k) * math.comb(8, 11 - k) / math.comb(20, 11)
        for k in range(3, 12)
    }
    assert set(observed) <= set(expected)
    # 26.1 is the 99.9th percentile of the chi-squared distribution with 8 degrees of freedom.
    assert sum((observed[k] - mean) ** 2 / mean for k, mean in expected.items()) < 26.1


def test_hypergeometric_sampling_handles_large_populations(spark):
    samples = draws(spark, 200, marked=10**10, total=4 * 10**10, taken=10**5)
    expected_std = math.sqrt(10**5 * 0.25 * 0.75)
    assert (
        abs(samples.mean() - 25_000) < 4 * expected_std / math.sqrt(200)
        and 0.8 < samples.std() / expected_std < 1.2
    )


def test_communication_matrix_has_exact_marginals_and_hypergeometric_variance(spark):
    source_sizes = np.array([0, 10_000, *[330] * 62])
    shard_sizes = np.array([0, 460, *[2000] * 15])
    sizes_df = frame(
        spark,
        "source long, count long",
        [pair for pair in enumerate(source_sizes.tolist()) if pair[1]],
    )
    matrix = np.array(
        [
            counts
            for _, counts in collect_sorted_rows(
                sample_communication_matrix(sizes_df, 6, shard_sizes.tolist(), 1)
            )
        ]
    )
    assert (
        (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == shard_sizes).all()
        and matrix.min() == 0
    )
    means = np.outer(source_sizes[1:], shard_sizes[1:]) / source_sizes.sum()
    dof = 62 * 15
    assert abs(((matrix[1:, 1:] - means) ** 2 / means).sum() - dof) < 4 * math.sqrt(
        2 * dof
    )


def test_shuffle_is_uniform_and_depends_only_on_seed(spark, tmp_path):
    df = spark.range(5003).toDF("doc_id")
    sharded_df = assign_shards(df, 5, rows_per_partition=200, min_partitions=1)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition",
        physical_plan(sharded_df),
    )
    baseline = collect_sorted_rows(sharded_df)
    assert sorted(row[1:] for row in baseline) == expected_shard_positions(5003, 5)
    assert baseline == collect_sorted_rows(
        assign_shards(df.repartition(3), 5, rows_per_partition=200, min_partitions=1)
    )

    reseeded = collect_sorted_rows(
        assign_shards(df, 5, seed=1, rows_per_partition=200, min_partitions=1)
    )
    correlations = np.corrcoef(np.hstack([baseline, np.array(reseeded)[:, 1:]]).T)
    assert np.abs(correlations - np.eye(5)).max() < 4 / math.sqrt(5003)

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=4").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1000))


def test_shard_statistics_match_random_permutation(spark):
    def compute_statistics(ids):
        """Return the variance of id-range counts per shard, the ascent count, and how many consecutive ids share a shard."""
        shards = np.argsort(ids) // 1000
        range_counts = np.bincount(6 * shards + np.arange(6000) // 1000)
        return (
            range_counts.var(),
            (np.diff(ids) > 0).sum(),
            (np.diff(shards) == 0).sum(),
        )

    sharded_df = assign_shards(spark.range(6000).toDF("doc_id"), 6, min_partitions=8)
    actual = compute_statistics(
        np.array(
            [
                doc_id
                for *_, doc_id in collect_sorted_rows(
                    sharded_df, "shard", "slot", "doc_id"
                )
            ]
        )
    )
    reference = [
        compute_statistics(np.random.default_rng(seed).permutation(6000))
        for seed in range(500)
    ]
    assert (np.min(reference, axis=0) < actual).all() and (
        actual < np.max(reference, axis=0)
    ).all()


def test_assigns_unique_slots_to_edge_case_rows(spark):
    rows = [(1, "same")] * 4 + [
        (1, "other"),
        (None, None),
        (None, ""),
        (2, "long " * 200_000),
    ]
    docs_df = with_clashing_columns(frame(spark, DOCS_SCHEMA, rows)).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    sharded = assign_shards(docs_df, 11, min_partitions=4).toArrow()
    assert collect_sorted_rows(sharded, "shard", "slot") == expected_shard_positions(
        8, 11
    )
    assert Counter(collect_rows(sharded, "doc_id", "text")) == Counter(rows)
    assert sorted(sharded.column_names) == sorted(docs_df.columns)
    assert set(collect_rows(sharded, "row", "source", "dotted.name")) == {
        ("extra",) * 3
    }


def test_hot_keys_and_duplicate_rows_do_not_skew_partitions(spark):
    rows = [
        row
        for n in range(1000)
        for row in [(n, "own id"), (None, f"no id {n}"), (-1, "the same row")]
    ]
    docs_df = frame(spark, DOCS_SCHEMA, rows)
    _, sizes_df = assign_source_partitions(
        docs_df, ["doc_id"], 16, crowded_rows=400, seed=0
    )
    counts = [count for _, count in collect_rows(sizes_df)]
    assert sum(counts) == 3000 and max(counts) < 250

    baseline, repartitioned = (
        assign_shards(input_df, 4, rows_per_partition=200, min_partitions=1).toArrow()
        for input_df in (docs_df, docs_df.repartition(5))
    )
    assert collect_sorted_rows(baseline, "shard", "slot") == expected_shard_positions(
        3000, 4
    )
    assert Counter(collect_rows(baseline, "doc_id", "text")) == Counter(rows)
    assert Counter(collect_rows(baseline)) == Counter(collect_rows(repartitioned))


def test_empty_input(spark):
    assert (
        assign_shards(frame(spark, DOCS_SCHEMA, []), 3, min_partitions=2).collect()
        == []
    )


def test_query_computes_size_and_checksum_after_sharding(
    spark, sample_dir, monkeypatch
):
    def fake_assign_shards(df, num_shards):
        return df.withColumns(
            {"text": F.substring("text", 1, 3), "shard": F.lit(0), "slot": F.lit(0)}
        )

    monkeypatch.setattr(queries, "assign_shards", fake_assign_shards)
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        document_shards(spark, sample_dir), "doc_id", "size", "text_crc32"
    ) == [
        (doc_id, len(text[:3].encode()) + 8, zlib.crc32(text[:3].encode()))
        for doc_id, text in docs
    ]


def test_query_returns_metadata_for_every_document(spark, sample_dir):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    result = document_shards(spark, sample_dir).toArrow()
    assert collect_sorted_rows(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(result, "shard", "slot") == expected_shard_positions(
        len(docs), 24
    )
