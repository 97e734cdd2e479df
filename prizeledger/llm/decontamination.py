"""Detect benchmark passages in training documents by winnowing, using only DataFrame operations.

A window of t words contains t - k + 1 word k-grams, and the minimum of their hashes is the window's
fingerprint. Adjacent windows usually share a fingerprint, so a text has several times fewer fingerprints than
windows, yet two texts that share t consecutive words are guaranteed to share one (Schleimer, Wilkerson
and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003).

Document fingerprints are joined with benchmark fingerprints. Each hit is then expanded to the windows
that selected it, and those are compared word for word, so hash collisions cannot affect the result.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.llm.columns import inclusive_range, let
from prizeledger.llm.tables import wrap_rows, prepare_join_side, unwrap_rows
from prizeledger.operators.joins import lookup
from prizeledger.session import materialize

# A word is a run of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure the overlap of each row of ``docs`` (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``).

    Words are compared with A-Z lowercased. Every ``window_size`` consecutive words of an item form a window;
    a shorter item is a single window. A document word is matched if it falls within an occurrence of any window.

    The result has ``doc_id``, ``n_words``, ``n_hit``, the matching ``item_ids`` (as sorted strings), the
    maximal ``spans`` of matched words (zero-based ``start``, exclusive ``end``) and ``contaminated``, which is true
    if at least one word and at least ``min_percent`` percent of all words are matched.

    Null texts have no words. Rows with a duplicate or null ``doc_id`` are each scored on their own text. An item
    with a null id matches words but is not listed; a duplicate item is listed once. Other columns are ignored.
    Texts are never truncated. An empty benchmark matches nothing, and empty ``docs`` gives an empty result.
    """
    word_counts_df = docs.select(
        "doc_id",
        _row_key().alias("doc"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).alias(
            "n_words"
        ),
    )
    return word_counts_df.join(
        materialize(_compute_overlaps(docs, benchmark, window_size, min_percent)),
        "doc",
        "left",
    ).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`benchmark_overlap` flags as contaminated, preserving all columns."""
    contaminated_df = (
        _compute_overlaps(docs, benchmark, window_size, min_percent)
        .where("contaminated")
        .select("doc")
    )
    return unwrap_rows(
        wrap_rows(docs, doc=_row_key()).join(
            prepare_join_side(contaminated_df), "doc", "left_anti"
        )
    )


def winnow(words: Column, window_size: int) -> Column:
    """Return the ``fingerprint`` of each window of ``window_size`` words, only at the ``start`` where it changes.

    An entry covers the windows from its start onward that can contain the same n-gram. If repetitive text
    makes a fingerprint persist beyond those windows, it is emitted again.
    """

    def select_fingerprints(min_hashes: Column) -> Column:
        def build_entry(fingerprint: Column, start: Column) -> Column:
            is_covered = (
                fingerprint == F.get(min_hashes, start - 1)
            ) & ~fingerprint.eqNullSafe(
                F.get(min_hashes, start - _ngrams_per_window(window_size))
            )
            return F.when(is_covered, None).otherwise(
                F.struct(fingerprint.alias("fingerprint"), start.alias("start"))
            )

        return F.array_compact(F.transform(min_hashes, build_entry))

    return let(_window_min_hashes(words, window_size), select_fingerprints)


def _window_min_hashes(words: Column, window_size: int) -> Column:
    """Return the minimum n-gram hash of each window. Lowercases non-ASCII too, which can only add candidate hits."""
    word_hashes = F.transform(words, lambda word: F.xxhash64(F.lower(word)))
    ngram_hashes = _sliding_reduce(
        word_hashes, window_size - _ngrams_per_window(window_size) + 1, F.xxhash64
    )
    return _sliding_reduce(ngram_hashes, _ngrams_per_window(window_size), F.least)


def _ngrams_per_window(window_size: int) -> int:
    return (window_size + 1) // 2


def _sliding_reduce(
    items: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` items by recursively combining two possibly overlapping halves.

    Spark copies the whole array for each ``slice``, so one slice per position would be quadratic in the text length.
    """
    if width == 1:
        return items
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - shift, F.lit(0))
        return F.zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, shift + 1, count),
            lambda a, b: combine(a, b),
        )

    return let(_sliding_reduce(items, width - shift, combine), combine_halves)


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_size: int, min_percent: int
) -> DataFrame:
    """Return overlap statistics for each ``doc`` that contains at least one benchmark window."""
    if window_size < 1:
        raise ValueError("A window must hold at least one word.")
    windows_df = materialize(_benchmark_windows(benchmark, window_size))
    # Safe to collect: there are at most `window_size` distinct lengths.
    lengths = sorted(windows_df.agg(F.collect_set("length")).first()[0]) or [
        window_size
    ]
    span_sizes = sorted(
        {_guaranteed_span(length, window_size) for length in lengths}, reverse=True
    )
    texts_df = docs.select(_row_key().alias("doc"), "text")

    # Sizes are descending and larger ones yield null, so coalesce picks the fingerprint for the passage's own size.
    passage_fingerprint = F.coalesce(
        *[
            F.get(_window_min_hashes(F.split("passage", " "), size), 0)
            for size in span_sizes
        ]
    )
    benchmark_fingerprints_df = windows_df.select(
        passage_fingerprint.alias("fingerprint"), "length"
    ).distinct()
    doc_fingerprints = let(
        _words(), lambda words: F.concat(*[winnow(words, size) for size in span_sizes])
    )
    hits_df = materialize(
        texts_df.select("doc", F.inline(doc_fingerprints))
        .join(prepare_join_side(benchmark_fingerprints_df), "fingerprint")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "length")).alias("hits"))
    )
    candidate_docs_df = texts_df.join(
        prepare_join_side(hits_df.select("doc")), "doc", "left_semi"
    ).join(hits_df, "doc")
    candidate_passages_df = candidate_docs_df.select(
        "doc", F.inline(let(_words(), lambda words: _expand_hits(words, window_size)))
    )

    occurrence = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    n_hit = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        lookup(candidate_passages_df, windows_df, "passage")
        .groupBy("doc", "n_words")
        .agg(
            F.collect_set(occurrence).alias("occurrences"),
            F.collect_set("item_ids").alias("item_ids"),
        )
        .withColumn("spans", _merged(F.col("occurrences")))
        .withColumn("n_hit", n_hit.cast("long"))
        .select(
            "doc",
            "n_hit",
            F.sort_array(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"),
            "spans",
            (100 * F.col("n_hit") >= min_percent * F.col("n_words").cast("long")).alias(
                "contaminated"
            ),
        )
    )


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return one row per distinct window, with its ``passage``, ``length`` and the ``item_ids`` that contain it."""

    def build_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window_size))
        return F.transform(
            inclusive_range(0, F.size(words) - F.greatest(length, F.lit(1))),
            lambda start: F.struct(
                _extract_passage(words, start, length).alias("passage"),
                length.alias("length"),
            ),
        )

    return (
        benchmark.select(
            F.col("item_id").cast("string"), F.inline(let(_words(), build_windows))
        )
        .groupBy("passage", "length")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _guaranteed_span(length: int, window_size: int) -> int:
    """Return the prefix length to fingerprint. Short items round down to a power of two to limit distinct sizes."""
    return window_size if length == window_size else 1 << (length.bit_length() - 1)


def _expand_hits(words: Column, window_size: int) -> Column:
    """Expand a document's fingerprint ``hits`` into the passages of all windows they may cover."""

    def build_windows(hit: Column) -> Column:
        last_start = F.least(
            hit["start"] + _ngrams_per_window(window_size) - 1,
            F.size(words) - hit["length"],
        )
        return F.transform(
            inclusive_range(hit["start"], last_start),
            lambda start: F.struct(
                start.alias("start"),
                _extract_passage(words, start, hit["length"]).alias("passage"),
                F.size(words).alias("n_words"),
            ),
        )

    return F.flatten(F.transform("hits", build_windows))


def _merged(intervals: Column) -> Column:
    """Merge overlapping or adjacent intervals.

    Starts and ends are sorted independently, so a gap occurs wherever a start exceeds the previous end.
    """

    def build_spans(starts: Column, ends: Column) -> Column:
        span_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        span_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            span_starts,
            span_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    starts = F.sort_array(intervals["start"])
    ends = F.sort_array(intervals["end"])
    return let(
        starts,
        lambda sorted_starts: let(
            ends, lambda sorted_ends: build_spans(sorted_starts, sorted_ends)
        ),
    )


def _extract_passage(words: Column, start: Column, length: Column) -> Column:
    """Join ``length`` words from ``start`` with spaces and lowercase A-Z."""
    passage = F.array_join(
        F.transform(F.sequence(start, start + length - 1), lambda i: words[i]), " "
    )
    return F.translate(passage, string.ascii_uppercase, string.ascii_lowercase)


def _words() -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN), 0)


def _row_key() -> Column:
    """Build a join key that distinguishes rows even when ``doc_id`` is null or is reused for a different text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
