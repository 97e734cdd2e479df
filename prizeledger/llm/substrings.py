"""Exact substring deduplication using relative Lempel-Ziv factorization (see :mod:`factoring`).

1. Compute each window's anchor (minimizer): the minimum hash of its word n-grams. Equal windows have equal anchors.
2. For every repeated anchor, add the windows around one of its occurrences to the reference. The reference is
   partitioned into blocks of bounded size that keep adjacent text together.
3. Factorize each document against every block it shares an anchor with, as only those can yield a long factor.
   A block that many documents need is replicated, so that no task processes more than one tile.
4. Mark long factors, and windows matched across factor boundaries, as duplicate spans in the document and its source.
5. Windows not found in their block can still duplicate one another. Repeat the steps on them, now using whole
   windows as anchors, until none remain.

Hashes only select candidates; every span is verified by comparing words. To keep first occurrences, the reference uses
the earliest occurrence of each anchor, so that every factor points backwards, and source spans are not removed.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.numbers import quotient, ceil_div
from prizeledger.llm.batches import (
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    from_utf8_buffers,
    to_utf8_buffers,
    words,
)
from prizeledger.llm.columns import sanitize_utf8
from prizeledger.llm.factoring import Passages, ReferenceBlock
from prizeledger.operators.joins import lookup, union_by_name
from prizeledger.session import materialize

# Approximate words per reference block. A tile holds one block and about as many words to factorize against it.
BLOCK_WORDS = 50_000

# Long runs of text are split into passages of about this many windows, which can be routed to different tiles.
_PASSAGE_WINDOWS = 2048

# A document is keyed by its id and a hash of id and text. A segment's key adds the index of its first word.
_DOCUMENT_KEY = ["doc_id", "origin"]
_PIECE_KEY = [*_DOCUMENT_KEY, "start"]
_PIECE_SCHEMA = "doc_id long, origin long, start long"


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 35,
    block_words: int = BLOCK_WORDS,
    keep_first: bool = False,
) -> DataFrame:
    """Remove duplicate word spans from ``docs`` (``doc_id``, ``text``).

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and ``text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of
    ``window`` consecutive words that also occur elsewhere, including in the same document. By default all occurrences
    are removed. ``spans`` lists the removed words as zero-based ranges from ``start`` to ``end`` (exclusive), and
    ``text`` contains the remaining words, joined by spaces.

    With ``keep_first``, a window is a duplicate only if it also starts earlier in the same document or occurs in one
    with a smaller id. The first occurrence is then kept, except where a later duplicate window overlaps it. Null ids
    sort last, and ties between documents with the same id are broken by a hash of the text.

    Texts are never truncated, and a text shorter than a window keeps all its words. A null text has no words and
    produces an empty string. Rows with the same id and text count as one document rather than as duplicates, and each
    gets that document's result. Rows with a null id, or with the same id and different texts, are ordinary documents.
    Empty input produces empty output. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))
    # Shift the hash so that a word index can be added without overflow. The sum is the word's position in the corpus.
    texts = texts.withColumn("origin", F.shiftright(F.xxhash64("doc_id", "text"), 1))

    segments = texts.withColumn("start", F.lit(0).cast("long"))
    anchor_words = (window + 2) // 3
    spans = []
    while not spans or not segments.isEmpty():
        routes = _route_anchors(segments, window, anchor_words, block_words, keep_first)
        factorized = materialize(
            _factored(_build_passages(segments, routes, window, block_words), window)
        )
        spans.append(factorized.where(F.col("text").isNull()))
        segments = factorized.dropna(subset="text").drop("end", "reference")
        anchor_words = window
    return _remove_spans(
        texts,
        (
            union_by_name(*spans).where("NOT reference")
            if keep_first
            else union_by_name(*spans)
        ),
    )


@dataclass(frozen=True)
class WordPlaces:
    """Word offsets in a batch: word ``i`` is ``data[starts[i]:ends[i]]``; text ``n`` starts at word ``firsts[n]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordPlaces":
        """Compute word offsets by splitting on ASCII whitespace."""
        data, offsets = to_utf8_buffers(texts)
        starts, ends = find_run_bounds(
            (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), offsets
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def excerpts(self, first_words: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the original text of each word range, including its inner whitespace."""
        sizes = self.ends[first_words + counts - 1] - self.starts[first_words]
        return from_utf8_buffers(
            self.data[concat_ranges(self.starts[first_words], sizes)],
            lengths_to_offsets(sizes),
        ).cast(pa.string())

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``keep_mask`` with single spaces, returning one string per text."""
        bounds = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        kept_words = (
            from_utf8_buffers(self.data, bounds)
            .take(2 * np.flatnonzero(keep_mask))
            .cast(pa.string())
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(keep_mask)[self.firsts], kept_words
            ),
            " ",
        )


def find_anchors(
    texts: pa.Array, window: int, anchor_words: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the text index of each anchor occurrence, and its ``anchor``, ``first`` window and ``windows`` count.

    The windows of an occurrence are consecutive. Ties for the minimum hash go to the leftmost n-gram, so two equal
    windows never share an occurrence.
    """
    tokens = words(texts)
    window_counts = np.maximum(tokens.counts() - window + 1, 0)
    ngram_hashes = _sliding_reduce(tokens.hashes()[tokens.ids], anchor_words, _chained)
    min_hashes = _sliding_reduce(ngram_hashes, window - anchor_words + 1, np.minimum)
    is_run_start = np.ones(len(min_hashes), bool)
    is_run_start[1:] = (min_hashes[1:] != min_hashes[:-1]) | (
        min_hashes == ngram_hashes[: len(min_hashes)]
    )[:-1]
    is_run_start[tokens.offsets[:-1][window_counts > 0]] = True

    run_starts = np.flatnonzero(is_run_start)
    row_ids = np.searchsorted(tokens.offsets, run_starts, side="right") - 1
    first = run_starts - tokens.offsets[row_ids]
    windows = np.minimum(
        np.diff(run_starts, append=len(min_hashes)), window_counts[row_ids] - first
    )
    valid = windows > 0
    return row_ids[valid], {
        "anchor": min_hashes[run_starts[valid]].view(np.int64),
        "first": first[valid],
        "windows": windows[valid],
    }


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two halves in the last step may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into an order-sensitive hash. The multiplier is 2 ** 64 divided by the golden ratio."""
    return (left ^ (left >> 32)) * np.uint64(0x9E3779B97F4A7C15) + right


def _route_anchors(
    segments: DataFrame,
    window: int,
    anchor_words: int,
    block_words: int,
    keep_first: bool,
) -> DataFrame:
    """Assign each occurrence of a repeated anchor to a ``block`` and flag whether it is that block's ``reference``."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            row_ids, anchors = find_anchors(chunk["text"], window, anchor_words)
            yield pa.record_batch(
                {**{name: chunk[name].take(row_ids) for name in _PIECE_KEY}, **anchors}
            )

    occurrences = materialize(
        segments.mapInArrow(
            extract_anchors, f"{_PIECE_SCHEMA}, anchor long, first long, windows long"
        )
    )
    position = F.col("origin") + F.col("start") + F.col("first")
    # When any occurrence can be the source, a plain numeric min avoids a sort-based aggregation.
    source = (
        F.min_by(position, F.struct(F.isnull("doc_id"), "doc_id", position))
        if keep_first
        else F.min(position)
    )
    repeated_anchors = materialize(
        occurrences.groupBy("anchor")
        .agg(source.alias("source"), (F.count("*") > 1).alias("recurs"))
        .where("recurs")
    )
    # Size estimate: an anchor covers half of the windows that could select it, plus the other words of its passage.
    n_blocks = (
        repeated_anchors.count() * (window - anchor_words // 2) // block_words + 1
    )
    block = F.pmod(
        F.xxhash64(quotient(F.col("source"), _PASSAGE_WINDOWS)), F.lit(n_blocks)
    )
    return lookup(occurrences, repeated_anchors, "anchor").select(
        *_PIECE_KEY,
        "first",
        "windows",
        block.alias("block"),
        (position == F.col("source")).alias("reference"),
    )


def _build_passages(
    segments: DataFrame, routes: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Extract the passages around repeated anchors and assign them to shards (``share``) of their ``block``."""
    route = F.struct("first", "windows", "block", "reference")
    segment_routes = routes.groupBy(*_PIECE_KEY).agg(
        F.sort_array(F.collect_set(route)).alias("routes")
    )
    routed = lookup(segments, materialize(segment_routes), _PIECE_KEY)

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from _extract_routed_passages(chunk, window)

    schema = f"{_PIECE_SCHEMA}, block long, reference boolean, words long, text string"
    passages = materialize(routed.mapInArrow(extract_passages, schema))
    queries = passages.where("NOT reference")
    shard_counts = materialize(
        queries.groupBy("block").agg(
            ceil_div(F.sum("words"), block_words).alias("shares")
        )
    )

    def assign_shards(rows: DataFrame, shard: Column) -> DataFrame:
        return lookup(rows, shard_counts, "block").select(
            *_PIECE_KEY, "reference", "text", "block", shard.alias("share")
        )

    all_shards = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
    references = assign_shards(passages.where("reference").distinct(), all_shards)
    return references.union(
        assign_shards(queries, F.pmod(F.xxhash64(*_PIECE_KEY), F.col("shares")))
    )


def _extract_routed_passages(
    chunk: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive anchor occurrences with the same route, and extract the text that their windows cover."""
    row_ids = np.repeat(
        np.arange(len(chunk)), pc.list_value_length(chunk["routes"]).to_numpy()
    )
    first, windows, block, reference = (
        np.asarray(field) for field in chunk["routes"].flatten().flatten()
    )
    route_keys = np.stack([row_ids, block, reference, first // _PASSAGE_WINDOWS])
    continues_run = (route_keys[:, 1:] == route_keys[:, :-1]).all(axis=0) & (
        first[1:] == (first + windows)[:-1]
    )
    run_starts = np.flatnonzero(np.append(True, ~continues_run))
    word_counts = np.add.reduceat(windows, run_starts) + window - 1
    word_index = WordPlaces.of(chunk["text"])
    yield pa.record_batch(
        {
            **_located(chunk, row_ids[run_starts], first[run_starts]),
            "block": block[run_starts],
            "reference": reference[run_starts],
            "words": word_counts,
            "text": word_index.excerpts(
                word_index.firsts[row_ids[run_starts]] + first[run_starts], word_counts
            ),
        }
    )


def _located(
    segments: pa.RecordBatch, rows: np.ndarray, word_offsets: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Build the key columns of the sub-segments that start at ``word_offsets`` within the given ``rows``."""
    return {
        **{name: segments[name].take(rows) for name in _DOCUMENT_KEY},
        "start": segments["start"].to_numpy()[rows] + word_offsets,
    }


def _factored(passages: DataFrame, window: int) -> DataFrame:
    """Return duplicate spans (with null ``text``) and the segments whose windows were not found in their block."""

    def factorize(tile: pa.Table) -> pa.Table:
        (sorted_tile,) = tile.sort_by("reference").combine_chunks().to_batches()
        return _factorize_tile(sorted_tile, window)

    schema = f"{_PIECE_SCHEMA}, end long, reference boolean, text string"
    return passages.groupBy("block", "share").applyInArrow(factorize, schema)


def _factorize_tile(tile: pa.RecordBatch, window: int) -> pa.Table:
    """Factorize a tile's query rows against its reference rows, which must be sorted last."""
    tokens = words(tile["text"])
    n_queries = tile["reference"].false_count
    query_ids, reference_ids = np.split(tokens.ids, [tokens.offsets[n_queries]])
    passages = Passages(query_ids, tokens.counts()[:n_queries], window)
    block = ReferenceBlock(reference_ids, tokens.counts()[n_queries:], window)
    matches = block.copies(passages)

    def build_spans(
        side: Passages,
        rows: pa.RecordBatch,
        window_mask: np.ndarray,
        with_text: bool = False,
    ) -> pa.Table:
        """Merge the selected windows into non-overlapping word spans, one per output row."""
        selected = np.flatnonzero(window_mask)
        starts, ends = find_run_bounds(
            _coverage_mask(len(window_mask), selected, selected + window), side.starts
        )
        row_ids = np.searchsorted(side.starts, starts, side="right") - 1
        word_offsets = starts - side.starts[row_ids]
        word_counts = ends - starts
        keys = _located(rows, row_ids, word_offsets)
        texts = pa.nulls(len(starts), pa.string())
        if with_text:
            word_index = WordPlaces.of(rows["text"])
            texts = word_index.excerpts(
                word_index.firsts[row_ids] + word_offsets, word_counts
            )
        in_reference = rows["reference"].take(row_ids)
        return pa.table(
            {
                **keys,
                "end": keys["start"] + word_counts,
                "reference": in_reference,
                "text": texts,
            }
        )

    is_queried = _coverage_mask(
        len(passages.windows), passages.starts, passages.ends - window + 1
    )
    is_matched = _coverage_mask(
        len(passages.windows),
        matches.start,
        matches.start + matches.length - window + 1,
    )
    is_source = _coverage_mask(
        len(block.windows), matches.source, matches.source + matches.length - window + 1
    )
    return pa.concat_tables(
        [
            build_spans(passages, tile[:n_queries], is_matched),
            build_spans(block, tile[n_queries:], is_source),
            build_spans(
                passages, tile[:n_queries], is_queried & ~is_matched, with_text=True
            ),
        ]
    )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true at every position covered by a ``[start, end)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans from the texts.

    Spans are first aggregated into one delta per word boundary, so a document's list is bounded by its word count.
    """
    boundaries = (
        spans.selectExpr(
            *_DOCUMENT_KEY, "stack(2, start, 1, end, -1) AS (word, change)"
        )
        .groupBy(*_DOCUMENT_KEY, "word")
        .agg(F.sum("change").alias("change"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("word", "change")).alias("edges"))
    )

    def remove_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_remove_between_edges, iter_chunks(batches))

    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"
    return lookup(texts, materialize(boundaries), _DOCUMENT_KEY, "left").mapInArrow(
        remove_words, schema
    )


def _remove_between_edges(chunk: pa.RecordBatch) -> pa.RecordBatch:
    word_index = WordPlaces.of(chunk["text"])
    positions, deltas = (
        np.asarray(field) for field in chunk["edges"].flatten().flatten()
    )
    doc_offsets = np.repeat(
        word_index.firsts[:-1],
        pc.list_value_length(chunk["edges"]).fill_null(0).to_numpy(),
    )
    is_removed = (
        np.cumsum(
            np.bincount(positions + doc_offsets, deltas, len(word_index.starts) + 1)
        )[:-1]
        > 0
    )

    starts, ends = find_run_bounds(is_removed, word_index.firsts)
    span_offsets = np.searchsorted(starts, word_index.firsts)
    doc_offsets = np.repeat(word_index.firsts[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(word_index.firsts),
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "spans": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), spans
            ),
            "text": word_index.joined(~is_removed),
        }
    )
