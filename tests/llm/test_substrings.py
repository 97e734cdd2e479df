"""Test relative Lempel-Ziv parsing against naive search, and span removal against brute-force window counts."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prizeledger.llm import substrings
from prizeledger.llm.factoring import Passages, ReferenceBlock
from prizeledger.llm.queries import load_reference_sql, repeated_passages
from prizeledger.llm.substrings import find_anchors, remove_repeated_spans
from tests.llm.support import (
    DOCS_SCHEMA,
    make_docs_df,
    run_reference_sql,
    generate_words,
    with_clashing_columns,
)
from tests.support import frame, collect_rows, collect_sorted_rows


def sliding_windows(words, window_size):
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def brute_force_repeated_spans(docs, window_size, keep_first=False):
    words_by_doc = {
        (key, text or ""): [word.decode() for word in (text or "").encode().split()]
        for key, text in docs
    }
    counts = Counter(
        ngram
        for words in words_by_doc.values()
        for ngram in sliding_windows(words, window_size)
    )
    first_occurrences = {}
    for doc in (
        sorted(words_by_doc, key=lambda doc: (doc[0] is None, doc[0] or 0))
        if keep_first
        else ()
    ):
        for start, ngram in enumerate(sliding_windows(words_by_doc[doc], window_size)):
            first_occurrences.setdefault(ngram, (*doc, start))
    retained = set(first_occurrences.values())
    for doc_id, text in docs:
        words = words_by_doc[doc_id, text or ""]
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(words, window_size))
            if counts[ngram] > 1
        ]
        starts = [start for start in starts if (doc_id, text, start) not in retained]
        removed = {start + offset for start in starts for offset in range(window_size)}
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ], deduped_text


def assert_matches_brute_force(spark, docs, window_size, **options):
    result_df = remove_repeated_spans(
        with_clashing_columns(frame(spark, DOCS_SCHEMA, docs)).repartition(3),
        window_size,
        **options,
    )
    expected = brute_force_repeated_spans(
        docs, window_size, options.get("keep_first", False)
    )
    assert sorted(collect_rows(result_df), key=repr) == sorted(expected, key=repr)


def packed(cls, sequences, window_size):
    return cls(
        np.array(sum(sequences, []), np.int32),
        np.array(list(map(len, sequences))),
        window_size,
    )


SEQUENCES = st.lists(
    st.lists(st.sampled_from([0, 1, 256]), min_size=1, max_size=14),
    min_size=1,
    max_size=3,
)


@settings(deadline=None, database=None, max_examples=400)
@given(SEQUENCES, SEQUENCES, st.integers(1, 6))
def test_factors_are_greedy_and_copies_cover_all_shared_windows(
    raw_reference, sequences, window_size
):
    reference, seen_windows = [], set()
    for words in raw_reference:
        reference.append([])
        for word in words:
            if (
                suffix := tuple([*reference[-1], word][-window_size:])
            ) not in seen_windows:
                reference[-1].append(word)
                seen_windows |= {suffix} if len(suffix) == window_size else set()
    block = packed(ReferenceBlock, reference, window_size)
    passages = packed(Passages, sequences, window_size)
    reference_ngrams = {
        ngram
        for words in reference
        for size in range(15)
        for ngram in sliding_windows(words, size)
    }

    expected_factors, shared_starts = [], set()
    for start, words in zip(passages.starts, sequences):
        shared_starts |= {
            start + pos
            for pos, ngram in enumerate(sliding_windows(words, window_size))
            if ngram in seen_windows
        }
        while words:
            size = max(
                size
                for size in range(len(words) + 1)
                if tuple(words[:size]) in reference_ngrams
            )
            expected_factors.append((start, size))
            start, words = start + max(size, 1), words[max(size, 1) :]
    factors = block.parse(passages)
    copies = block.copies(passages)
    assert list(zip(factors.start, factors.length)) == expected_factors
    assert {
        start + offset
        for start, _, size in zip(*copies)
        for offset in range(size - window_size + 1)
    } == shared_starts
    assert (passages.windows[copies.start] == block.windows[copies.source]).all()


def test_finds_window_spanning_two_short_factors():
    block = packed(ReferenceBlock, [[1, 2, 3, 9], [2, 3, 4, 5]], 4)
    passages = packed(Passages, [[1, 2, 3, 4, 5]], 4)
    assert block.parse(passages).length.tolist() == [3, 2]
    assert [field.tolist() for field in block.copies(passages)] == [[1], [5], [4]]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab  ", max_size=60), max_size=4),
    st.integers(1, 3),
    st.integers(0, 4),
)
def test_each_window_has_one_anchor_and_duplicates_share_it_in_separate_groups(
    texts, anchor_words, extra_words
):
    text_indices, anchors = find_anchors(
        pa.array(texts, pa.string()), anchor_words + extra_words, anchor_words
    )
    windows = [
        sliding_windows(text.split(), anchor_words + extra_words) for text in texts
    ]
    groups = [
        windows[i][first : first + n]
        for i, first, n in zip(text_indices, anchors["first"], anchors["windows"])
    ]
    assert sum(groups, []) == sum(windows, []) and all(
        len(set(group)) == len(group) for group in groups
    )
    assignments = {
        (ngram, anchor)
        for group, anchor in zip(groups, anchors["anchor"])
        for ngram in group
    }
    assert len(assignments) == len(dict(assignments))


@pytest.mark.parametrize(("window", "letters"), [(1, "abcdefgh"), (9, "abc")])
def test_small_vocabulary_matches_brute_force_across_many_blocks(
    spark, monkeypatch, window, letters
):
    monkeypatch.setattr(substrings, "_PASSAGE_WINDOWS", 16)
    rng = random.Random(window)
    texts = [
        " ".join([f"own{n}", *rng.choices(letters, k=rng.randrange(90))])
        for n in range(60)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), window, block_words=200)


def test_handles_edge_case_rows(spark):
    story = generate_words(1, 200)
    quote = generate_words(2, 35)
    texts = [
        story,
        story,
        [*story[:90], "edited", *story[91:]],
        [*generate_words(3, 50), *quote],
        [*quote, *generate_words(4, 50)],
        quote[:34],
        quote[:34],
        [word.upper() for word in quote],
        ["again"] * 36,
        ["once"] * 35,
        [*generate_words(5, 40), "between", *generate_words(5, 40)],
        [*generate_words(6, 150_000), *story[50:120], *generate_words(6, 6000)],
    ]
    docs = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    docs += [
        (20, None),
        (21, ""),
        (22, " \t\n"),
        (23, "\x0b\r\n".join(quote) + " no break 猫 "),
    ]
    docs += [(24, " ".join(generate_words(7, 60)))] * 2 + [
        (None, " ".join(generate_words(8, size))) for size in (40, 50)
    ]
    docs += [(25, " ".join(generate_words(9, size))) for size in (40, 50)]
    assert_matches_brute_force(spark, docs, 35)


def test_keep_first_retains_first_occurrences(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_PASSAGE_WINDOWS", 16)
    rng = random.Random(4)
    story = " ".join(generate_words(1, 80))
    docs = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(90))))
        for doc_id in range(60)
    ]
    docs += [
        (None, story),
        (70, story),
        (-3, story),
        (-3, story),
        (71, None),
        (72, ""),
        (73, "again " * 30),
    ]
    docs += [
        (74, " ".join([*generate_words(2, 20), "between", *generate_words(2, 20)]))
    ]
    assert_matches_brute_force(spark, docs, 9, block_words=200, keep_first=True)
    removed_counts = {
        doc_id: n_removed
        for doc_id, _, n_removed, *_ in brute_force_repeated_spans(
            docs, 9, keep_first=True
        )
    }
    assert [removed_counts[doc_id] for doc_id in (-3, 70, None, 73, 74)] == [
        0,
        80,
        80,
        29,
        20,
    ]


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_chained", lambda left, right: left)
    texts = ["a b x", "a c y", "a c z", "a d"]
    assert_matches_brute_force(spark, list(enumerate(texts)), 2)


def test_frequent_passage_does_not_skew_tiles(spark, monkeypatch):
    tile_dfs, original_fn = [], substrings._factored
    monkeypatch.setattr(
        substrings,
        "_factored",
        lambda df, window: tile_dfs.append(df) or original_fn(df, window),
    )
    texts = [
        " ".join(
            generate_words(n, 20)
            + generate_words(-(n % 3 and n) - 1000, 60)
            + generate_words(5000 + n, 20)
        )
        for n in range(900)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 35, block_words=1000)
    tile_sizes = collect_rows(
        tile_dfs[0].groupBy("block", "share").agg(F.count("*").alias("rows")), "rows"
    )
    assert len(tile_sizes) > 15 and max(tile_sizes) < (40,)


def test_periodic_text_does_not_produce_one_row_per_window(spark, monkeypatch):
    output_dfs, original_fn = [], substrings._factored
    monkeypatch.setattr(
        substrings,
        "_factored",
        lambda *args: output_dfs.append(original_fn(*args)) or output_dfs[-1],
    )
    texts = [
        " ".join(
            generate_words(n, 10) + ["to", "and", "fro"] * 100 + generate_words(-n, 10)
        )
        for n in range(1, 31)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 35)
    assert sum(df.count() for df in output_dfs) < 8 * len(texts)


def test_handles_block_with_more_splits_than_passages(spark):
    assert_matches_brute_force(
        spark, list(enumerate([" ".join(generate_words(1, 50))] * 2)), 35, block_words=3
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_input_and_null_text(spark, texts):
    assert collect_rows(remove_repeated_spans(make_docs_df(spark, texts))) == [
        (0, 0, 0, [], "")
    ] * len(texts)


def test_query_matches_brute_force_and_reference_sql(spark, sample_dir):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (*fields, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *fields, _, deduped_text in brute_force_repeated_spans(docs, 35)
    ]
    assert collect_sorted_rows(repeated_passages(spark, sample_dir)) == expected
    assert (
        collect_sorted_rows(
            run_reference_sql(sample_dir, load_reference_sql(repeated_passages))
        )
        == expected
    )
    assert 0 < sum(n_removed > 0 for _, _, n_removed, _ in expected) < len(docs)
