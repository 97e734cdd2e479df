"""Test winnowing-based decontamination against a brute-force n-gram search."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from prizeledger.llm import tables
from prizeledger.llm.decontamination import benchmark_overlap, drop_contaminated, winnow
from prizeledger.llm.queries import benchmark_contamination, load_reference_sql
from prizeledger.session import settings
from tests.llm.support import (
    DOCS_SCHEMA,
    make_docs_df,
    run_reference_sql,
    generate_words,
    with_clashing_columns,
)
from tests.support import frame, collect_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items):
    words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split(item)
        size = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    boundaries = sorted(
        matched_positions ^ {position + 1 for position in matched_positions}
    )
    spans = [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        spans,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def assert_matches_brute_force(spark, docs, items):
    result = benchmark_overlap(
        with_clashing_columns(frame(spark, DOCS_SCHEMA, docs)),
        frame(spark, ITEMS_SCHEMA, items),
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in docs
    ]
    assert sorted(collect_rows(result), key=repr) == sorted(expected, key=repr)


def test_finds_all_shared_ngrams_with_frequent_hash_ties(spark, monkeypatch):
    rng = random.Random(1)
    docs = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 120))))
        for doc_id in range(150)
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(9, 30))))
        for item_id in range(12)
    ]
    monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_brute_force(
            spark, [*docs, (150, "a " * 300)], [*items, (12, "a " * 13)]
        )


def test_edge_case_documents_and_items(spark):
    passage = generate_words(1, 30)
    passage_text = " ".join(passage)
    items = [
        (10, passage_text),
        (9, passage_text),
        (9, passage_text),
        (None, "nameless item"),
        (2, None),
        (3, "?!"),
        (4, "Émile"),
        (5, "one two three four five"),
        (6, "one two three four six seven"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, " ".join(passage[:12])),
        (4, ",\n_".join(passage[5:18]).upper()),
        (5, passage_text),
        (5, passage_text),
        (5, "another text"),
        (None, passage_text),
        (None, "a nameless item"),
        (6, "émile ÉMILE"),
        (7, "one two three four"),
        (8, "one two three four five one two three four six"),
        (9, " ".join(generate_words(2, 247) + passage[:13])),
        (10, " ".join(generate_words(2, 248) + passage[:13])),
        (11, " ".join(generate_words(3, 400_000) + passage)),
    ]
    assert_matches_brute_force(spark, docs, items)

    docs_df = with_clashing_columns(frame(spark, DOCS_SCHEMA, docs))
    clean_df = drop_contaminated(docs_df, frame(spark, ITEMS_SCHEMA, items))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (7,),
        (10,),
        (11,),
    ]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_empty_tables(spark, docs, items):
    assert_matches_brute_force(spark, docs, items)


def test_winnow_selects_about_a_quarter_of_hashes(spark):
    fingerprint_count = F.size(winnow(F.col("words"), 13))
    words_df = make_docs_df(spark, [" ".join(generate_words(4, 4000))]).select(
        F.split("text", " ").alias("words")
    )
    assert 900 < words_df.select(fingerprint_count).first()[0] < 1100


def test_query_matches_reference_sql_and_brute_force(spark, sample_dir):
    actual = benchmark_contamination(spark, sample_dir).toArrow()
    expected = run_reference_sql(
        sample_dir, load_reference_sql(benchmark_contamination)
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected) and any(
        actual["contaminated"].to_pylist()
    )

    items = collect_rows(
        spark.read.parquet(f"{sample_dir}/benchmark.parquet"), "item_id", "text"
    )
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    for (_, text), (_, *metrics) in zip(docs, collect_sorted_rows(actual), strict=True):
        n_words, n_matched, matched_ids, _, contaminated = brute_force_contamination(
            text, items
        )
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        assert metrics == [n_words, n_matched, len(matched_ids), digest, contaminated]
