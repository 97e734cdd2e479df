"""Test tree-based bin packing against a linear search, and exact write/read round trips of packed sequences."""

import base64
import os
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from prizeledger.llm.packing import best_fit_decreasing, read_packed, write_packed
from prizeledger.llm.queries import packed_sequences
from prizeledger.llm.tokenizing import (
    SPLIT_PATTERN,
    default_vocabulary_path,
    tokenizer_factory,
)
from tests.llm.support import DOCS_SCHEMA, generate_words, with_clashing_columns
from tests.support import frame, collect_rows

END = 50256


@pytest.fixture(scope="module")
def plain():
    lines = map(bytes.split, Path(default_vocabulary_path()).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def cached():
    return tokenizer_factory(default_vocabulary_path())()


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def segments_by_doc(sequences):
    doc_segments = defaultdict(list)
    for doc_ids, offsets, bounds, ids in collect_rows(
        sequences, "doc_ids", "doc_offsets", "cu_seqlens", "input_ids"
    ):
        ids = np.frombuffer(ids, "<u2").tolist()
        assert set(ids[bounds[-1] :]) <= {END}
        for doc_id, offset, (start, end) in zip(
            doc_ids, offsets, pairwise(bounds), strict=True
        ):
            doc_segments[doc_id].append((offset, ids[start:end]))
    return {doc_id: sorted(segments) for doc_id, segments in doc_segments.items()}


def expected_segments(encoding, docs, seq_length):
    expected = defaultdict(list)
    for doc_id, text in docs:
        ids = [*encoding.encode_ordinary(text or ""), END]
        expected[doc_id] += [
            (start, ids[start : start + seq_length])
            for start in range(0, len(ids), seq_length)
        ]
    return {doc_id: sorted(segments) for doc_id, segments in expected.items()}


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda cap: st.tuples(st.just(cap), st.lists(st.integers(1, cap), max_size=80))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        feasible_loads = [load for load in loads if load + size <= capacity]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.text("aB's1.<|>é \n\t 　\x00😀", max_size=25), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(plain, cached, texts):
    assert encode_texts(cached, texts) == [
        plain.encode_ordinary(text) for text in texts
    ]


def test_supports_other_vocabulary_formats_and_very_long_words(plain, cached):
    texts = ["", "Some  text <|endoftext|> é"]
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    assert encode_texts(
        tokenizer_factory(f"{tokenizer_dir}/byte_bpe_50k.json")(), texts
    ) == encode_texts(cached, texts)
    model_path = f"{tokenizer_dir}/piece_bpe_32k.model"
    assert (
        sentencepiece.SentencePieceProcessor(model_path).decode(
            encode_texts(tokenizer_factory(model_path)(), texts)
        )
        == texts
    )
    assert plain.decode(encode_texts(cached, ["ab" * 50_000])[0]) == "ab" * 50_000


@pytest.mark.parametrize(
    "phrase",
    [
        "привет большой мир ",
        "καλημέρα\u3000\u3000κόσμε, ",
        "吾輩は猫である。名前はまだ無い",
        "ab",
    ],
)
def test_long_texts_in_any_script_match_reference_tokenizer(plain, phrase):
    ids, _ = tokenizer_factory(default_vocabulary_path())().encode(
        pa.array([phrase * 20_001])
    )
    assert ids.tolist() == plain.encode_ordinary(phrase * 20_001)


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        default_vocabulary_path()


def test_edge_case_documents_round_trip(spark, plain, tmp_path):
    docs = [
        (doc_id, " ".join(generate_words(doc_id, doc_id % 30))) for doc_id in range(300)
    ]
    docs += [
        (None, "no id"),
        (-1, None),
        (-2, "twice"),
        (-2, "twice"),
        (-3, " ".join(generate_words(0, 20_000))),
    ]
    docs += [(-4, "<|endoftext|>"), (-5, " a" * 63), (-6, " a" * 64)]
    write_packed(
        with_clashing_columns(frame(spark, DOCS_SCHEMA, docs)).repartition(2),
        str(tmp_path),
        64,
        pool_tokens=9000,
    )
    sequences = read_packed(spark, str(tmp_path)).toArrow()
    assert segments_by_doc(sequences) == expected_segments(plain, docs, 64)
    assert len(set(collect_rows(sequences, "partition", "pool", "row"))) == len(
        sequences
    )

    for name, row, bounds in collect_rows(sequences, "file", "row", "cu_seqlens")[::7]:
        layout = np.load(tmp_path / "matrices" / f"{name}.npz")
        padded_bounds = sorted({*bounds, 64})
        assert layout["position_ids"][row].tolist() == [
            pos for size in np.diff(padded_bounds) for pos in range(size)
        ]
        assert [
            end - 64 * row for end in layout["cu_seqlens"] if 0 <= end - 64 * row <= 64
        ] == padded_bounds
        assert (
            np.load(tmp_path / "matrices" / f"{name}.npy", mmap_mode="r").shape
            == layout["position_ids"].shape
        )


def test_empty_input(spark, tmp_path):
    write_packed(frame(spark, DOCS_SCHEMA, []), str(tmp_path))
    assert read_packed(spark, str(tmp_path)).collect() == []


def test_query_packs_every_token_with_little_padding(spark, plain, sample_dir):
    docs = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    sequences = packed_sequences(spark, sample_dir).toArrow()
    assert segments_by_doc(sequences) == expected_segments(plain, docs, 2048)
    assert sum(sequences["n_tokens"].to_pylist()) > 0.99 * 2048 * len(sequences)
    assert all(
        resets == bounds[:-1]
        for resets, bounds in collect_rows(sequences, "position_resets", "cu_seqlens")
    )
