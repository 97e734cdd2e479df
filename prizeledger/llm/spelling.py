"""Group the spelling variants in a corpus under their most frequent forms.

Words at edit distance 1 are found with a variable-length gram index (see :mod:`variable_grams`). The gram dictionary
is fitted on the full vocabulary, and the index is split into shards of bounded size. Each shard starts with all words
of two adjacent lengths. While a shard is oversized, its range of edit positions is bisected, and each half
hash-partitions the words by the letters outside its range, which similar words share. Each similar pair is therefore
counted in exactly one shard, however many words share a prefix or suffix.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.numbers import quotient
from prizeledger.llm.batches import slice_by_size, to_utf8_buffers
from prizeledger.llm.columns import sanitize_utf8
from prizeledger.llm.variable_grams import (
    PADDING,
    GramDictionary,
    find_candidate_pairs,
    find_edit_positions,
)
from prizeledger.operators.joins import lookup, union_by_name
from prizeledger.session import materialize

# A shard is split when its total letter count exceeds this limit, unless it has only a few words.
SHARD_LETTERS = 30_000
_SMALL_GROUP_WORDS = 8

# Batch size, in letters, for verifying candidate pairs.
_BATCH_LETTERS = 1 << 20

# ASCII letters and the upper quarter of Latin-1.
_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# A shard holds words of `length` or `length - 1` letters, and covers edit positions in [`low`, `high`).
_SHARD_KEY = ["length", "low", "high", "shard"]


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin letters in ``text``.

    Only A-Z are lowercased. Null or empty text produces no rows. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{_LETTER_PATTERN}{{{min_length},}}+"), 0
    )
    tokens = docs.select("doc_id", F.explode_outer(matches).alias("run")).dropna(
        subset="run"
    )
    return tokens.select(
        "doc_id",
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias(
            "word"
        ),
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    shard_letters: int = SHARD_LETTERS,
) -> DataFrame:
    """Count words and group their spelling variants, given one row per occurrence of a ``word``.

    Returns one row per word with at least ``min_length`` code points and ``min_count`` occurrences: ``word``, ``form``,
    ``root``, its count ``n``, ``n_near`` and ``form_n``. Two words are neighbours if they differ by one inserted,
    deleted or substituted code point. A word's ``form`` is its most frequent neighbour, with ties broken by code-point
    order, provided it occurs at least ``ratio`` times as often; otherwise ``form`` and ``form_n`` are null. The
    ``root`` is found by following forms transitively, and a word without a form is its own root.

    Null and empty words are ignored, duplicate rows count as separate occurrences, and word length is unlimited.
    Empty input produces an empty result. Other columns are ignored.
    """
    if min_length < 1 or ratio <= 1:
        raise ValueError("min_length must be positive, and ratio above 1.")
    counts = (
        occurrences.select(sanitize_utf8("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = materialize(
        counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    )
    has_form = F.col("nearest_n") >= ratio * F.col("n")
    with_forms = materialize(
        words.join(
            find_similar_words(words, GramDictionary.fit(words), shard_letters),
            "word",
            "left",
        ).select(
            "word",
            F.when(has_form, F.col("nearest")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("nearest_n")).alias("form_n"),
        )
    )
    with_roots = lookup(
        with_forms,
        _resolve_root_forms(with_forms.select("word", "form").dropna()),
        "form",
        "left",
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_similar_words(
    words: DataFrame, dictionary: GramDictionary, shard_letters: int = SHARD_LETTERS
) -> DataFrame:
    """Return ``n_near``, ``nearest`` and ``nearest_n`` for each word that has neighbours at edit distance 1.

    ``words`` has one row per distinct ``word``, with its count ``n``. ``nearest`` is the most frequent neighbour.
    Pairs are pre-aggregated within each shard, so they are never shuffled.
    """

    def search_group(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        length, low, high, _ = (part.as_py() for part in key)
        return _search_shard(shard, dictionary, length, range(low, high))

    grouped = assign_index_shards(words, shard_letters).groupBy(*_SHARD_KEY)
    return (
        grouped.applyInArrow(
            search_group, "word string, n_near long, nearest string, nearest_n long"
        )
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(F.struct(-F.col("nearest_n"), "nearest"))["nearest"].alias("nearest"),
            F.max("nearest_n").alias("nearest_n"),
        )
    )


def assign_index_shards(
    words: DataFrame, shard_letters: int = SHARD_LETTERS
) -> DataFrame:
    """Return one row per word and shard containing it, keyed by ``length``, ``low``, ``high`` and ``shard``."""
    length, low, high, num_words = map(F.col, ["length", "low", "high", "count"])
    pending = words.withColumn(
        "length", F.explode(F.array(F.length("word"), F.length("word") + 1))
    ).withColumns({"low": F.lit(0), "high": length, "shard": F.lit(0).cast("long")})
    is_oversized = (
        (num_words * length > shard_letters)
        & (num_words > _SMALL_GROUP_WORDS)
        & (high - low > 1)
    )
    midpoint = quotient(low + high, 2).cast("int")
    halves = F.array(
        F.struct(low, midpoint.alias("high")), F.struct(midpoint.alias("low"), high)
    )
    prefix_suffix_hash = F.xxhash64(F.left("word", low), F.right("word", length - high))
    # Target half-full shards, so that random variation alone does not trigger another split.
    new_shard = F.xxhash64(
        *_SHARD_KEY,
        F.pmod(prefix_suffix_hash, quotient(2 * num_words * length, shard_letters)),
    )

    finalized = []
    while not (
        oversized := materialize(
            pending.groupBy(*_SHARD_KEY).count().where(is_oversized)
        )
    ).isEmpty():
        finalized.append(lookup(pending, oversized, _SHARD_KEY, "left_anti"))
        bisected = lookup(pending, oversized, _SHARD_KEY).select(
            "word", "n", "length", "shard", "count", F.inline(halves)
        )
        pending = materialize(bisected.withColumn("shard", new_shard).drop("count"))
    return union_by_name(*finalized, pending)


def _search_shard(
    shard: pa.Table, dictionary: GramDictionary, length: int, edit_range: range
) -> pa.Table:
    """Index a shard, verify its candidate pairs, and aggregate those whose first difference is in ``edit_range``."""
    shard = shard.sort_by([("n", "descending"), ("word", "ascending")])
    words = shard["word"].combine_chunks()
    counts = shard["n"]
    lengths = pc.utf8_length(words).to_numpy()
    letters = np.full((len(words), length), ord(PADDING), np.uint32)
    is_shorter = lengths < length
    code_points = np.frombuffer(
        to_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    letters[np.arange(length) < lengths[:, None]] = code_points

    pairs = np.stack(find_candidate_pairs(dictionary.decompose(letters), is_shorter))
    pairs = pairs[:, is_shorter[pairs[1]] | (pairs[0] < pairs[1])]
    n_near = np.zeros(len(words), np.int64)
    nearest = np.full(len(words), len(words))
    for batch in slice_by_size(np.full(pairs.shape[1], length), _BATCH_LETTERS):
        longer, other = pairs[:, batch]
        edit_positions = find_edit_positions(
            letters[longer], letters[other], is_shorter[other]
        )
        verified_pairs = pairs[:, batch][
            :, (edit_positions >= edit_range.start) & (edit_positions < edit_range.stop)
        ]
        np.add.at(n_near, verified_pairs.ravel(), 1)
        np.minimum.at(nearest, verified_pairs.ravel(), verified_pairs[::-1].ravel())
    matched = np.flatnonzero(n_near)
    columns = [
        words.take(matched),
        n_near[matched],
        words.take(nearest[matched]),
        counts.take(nearest[matched]),
    ]
    return pa.table(columns, names=["word", "n_near", "nearest", "nearest_n"])


def _resolve_root_forms(edges: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``form`` that itself has a form. Pointer jumping doubles the hops on each pass."""
    roots = materialize(
        edges.join(edges.select(F.col("form").alias("word")).distinct(), "word").toDF(
            "form", "root"
        )
    )
    updated = roots
    while not updated.isEmpty():
        with_ancestors = materialize(
            lookup(roots, roots.toDF("root", "above"), "root", "left")
        )
        roots = with_ancestors.select("form", F.coalesce("above", "root").alias("root"))
        updated = with_ancestors.dropna()
    return roots
