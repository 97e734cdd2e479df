"""Test the gram index and spelling variant grouping against an all-pairs comparison of synthetic words."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prizeledger.llm.spelling import (
    assign_index_shards,
    extract_words,
    group_spelling_variants,
)
from prizeledger.llm.variable_grams import (
    GramDictionary,
    find_candidate_pairs,
    find_edit_positions,
)
from tests.llm.support import make_docs_df, generate_words, with_clashing_columns
from tests.support import frame, collect_rows, collect_sorted_rows


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), len(shorter)
    )
    return shorter[prefix_length:] == longer[prefix_length + 1 :]


def brute_force_corrections(occurrences, min_length=7, min_count=2, ratio=10):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word or "") >= min_length and n >= min_count
    }
    neighbours = {
        word: sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        for word in counts
    }
    corrections = {
        word: ranked[0][1]
        for word, ranked in neighbours.items()
        if ranked and -ranked[0][0] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def make_words_df(spark, occurrences):
    return with_clashing_columns(
        frame(spark, "word string, n string", [(word, "extra") for word in occurrences])
    )


def to_code_points(words, length):
    return np.array([list(map(ord, word.ljust(length))) for word in words], np.uint32)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.sets(st.text("ab ", min_size=1, max_size=4)),
    st.integers(1, 2),
    st.integers(3, 5),
    st.integers(1, 6),
)
def test_index_finds_all_one_edit_pairs_for_any_dictionary(
    frequent_grams, min_gram_length, max_gram_length, length
):
    words = [
        "".join(word)
        for size in (length, length - 1)
        for word in product("ab", repeat=size)
    ]
    code_points = to_code_points(words, length)
    is_shorter = np.array([len(word) < length for word in words])
    left, right = find_candidate_pairs(
        GramDictionary.of(
            list(frequent_grams), min_gram_length, max_gram_length
        ).decompose(code_points),
        is_shorter,
    )
    is_match = (
        find_edit_positions(code_points[left], code_points[right], is_shorter[right])
        >= 0
    )
    actual = {(words[a], words[b]) for a, b in zip(left[is_match], right[is_match])}
    assert actual == {
        (a, b)
        for a in words
        for b in words
        if len(a) == length and is_one_edit_apart(a, b)
    }


def test_decompose_extends_only_frequent_grams_and_computes_per_word_bounds():
    grams = GramDictionary.of(["th", "the"]).decompose(
        to_code_points(["mothers", "abcdefg"], 7)
    )
    # " m", "mo", "ot" and "ther" are kept; "he" is dropped because "ther" contains it.
    assert (
        grams.stays[0, 2:7].tolist() == [True, True, True, True, False]
        and grams.stays[1].all()
    )
    assert grams.code[0, 5] == GramDictionary.of(["ther"]).frequent[-1]
    # Editing the "r" affects four grams: "ther", "er" and "rs" contain it, and "s " immediately follows it.
    assert grams.affected.tolist() == [4, 3]


def test_dictionary_is_pruned_by_frequency_and_yields_few_candidates(spark):
    words = sorted({word for word in generate_words(1, 12_000) if len(word) == 8})
    dictionary = GramDictionary.fit(make_words_df(spark, words), min_share=0.002)
    gram_counts = Counter(
        f"   {word}   "[start : start + size]
        for word in words
        for start in range(11)
        for size in (2, 3)
    )
    frequent_grams = [
        gram for gram, count in gram_counts.items() if count > 0.002 * 11 * len(words)
    ]
    assert (
        dictionary.frequent.tolist()
        == GramDictionary.of(frequent_grams).frequent.tolist()
    )
    assert 0 < len(frequent_grams) < len(gram_counts)
    assert len(
        find_candidate_pairs(
            dictionary.decompose(to_code_points(words, 8)), np.zeros(len(words), bool)
        )[0]
    ) < 9 * len(words)


@pytest.mark.parametrize("shard_letters", [200, 10**6])
def test_dense_vocabulary_matches_brute_force_for_any_shard_size(spark, shard_letters):
    rng = random.Random(2)
    words = ["".join(rng.choices("aabé𝄞", k=rng.randint(1, 7))) for _ in range(900)]
    occurrences = [word for word in words for _ in range(rng.choice([1, 2, 2, 5, 30]))]
    result_df = group_spelling_variants(
        make_words_df(spark, occurrences), 1, ratio=2, shard_letters=shard_letters
    )
    assert collect_sorted_rows(result_df) == brute_force_corrections(
        occurrences, 1, ratio=2
    )


def test_handles_correction_chains_ties_and_edge_case_rows(spark):
    long_word = "".join(generate_words(3, 4000))
    counts = {
        "spelling": 20_000,
        "speling": 2000,
        "spelinq": 200,
        "spelinqq": 20,
        "spelinqqq": 2,
        "spelinqqqq": 1,
    }
    counts |= {
        "variant": 2,
        "variants": 20,
        "Variant": 20,
        "varient": 19,
        "varian": 99,
        "lonesome": 2,
    }
    counts |= {long_word: 20, long_word[:-1]: 2, "x" + long_word[1:]: 3, None: 5, "": 5}
    occurrences = list(Counter(counts).elements())
    actual = collect_sorted_rows(
        group_spelling_variants(make_words_df(spark, occurrences))
    )
    assert actual == brute_force_corrections(occurrences)
    assert {
        ("spelinqqq", "spelinqq", "spelling", 2, 1, 20),
        ("variant", "Variant", "Variant", 2, 3, 20),
    } <= set(actual)


def test_long_common_prefix_does_not_skew_shards(spark):
    words = [
        f"internationali{''.join(suffix)}" for suffix in product("abcdefgh", repeat=4)
    ]
    sharded_df = assign_index_shards(
        frame(spark, "word string, n long", [(word, 2) for word in words]),
        shard_letters=3600,
    )
    assert max(
        collect_rows(
            sharded_df.groupBy("length", "low", "high", "shard").count(), "count"
        )
    ) <= (200,)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    texts = ["Éclair ÉCLAIR×2 naïve_Œuvre", None, "", "ab " + "Long" * 100_000]
    words_df = extract_words(
        with_clashing_columns(make_docs_df(spark, texts)), min_length=3
    )
    assert collect_rows(words_df) == [
        (0, "Éclair"),
        (0, "Éclair×"),
        (0, "naïve"),
        (0, "uvre"),
        (3, "long" * 100_000),
    ]


def test_empty_input(spark):
    assert (
        group_spelling_variants(extract_words(make_docs_df(spark, []))).collect() == []
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    words = [
        word
        for (text,) in collect_rows(docs_df, "text")
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    expected = brute_force_corrections(
        [word.encode().lower().decode() for word in words], min_count=8, ratio=3
    )
    assert (
        collect_sorted_rows(
            group_spelling_variants(extract_words(docs_df), min_count=8, ratio=3)
        )
        == expected
    )
    assert any(correction for _, correction, *_ in expected)
