"""BM25 search with the roles reversed: the query items are indexed, and the documents are streamed against the index.

1. The items are split into blocks of bounded size, and each block's inverted index is broadcast.
2. One pass over the texts materializes each document's length and its term frequencies for the indexed terms. The
   corpus statistics are aggregated from that table.
3. Each task scores its documents against the index and keeps a top-k heap per item.
4. The heaps are merged. No shuffled data grows with document length or with a term's document frequency.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.numbers import quotient
from prizeledger.llm.batches import (
    TokenizedTexts,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    from_utf8_buffers,
    to_utf8_buffers,
    words,
)
from prizeledger.llm.columns import sanitize_utf8
from prizeledger.operators.joins import lookup, union_by_name
from prizeledger.operators.ordering import (
    add_positions,
    add_running_total,
    top_n_per_group,
)
from prizeledger.session import materialize

# Approximate bytes of item text per block. The block's index takes a few times as much memory.
BLOCK_BYTES = 8 << 20

# Approximate number of score contributions that a task accumulates at a time.
_STRIP_CELLS = 1 << 19

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps every other byte to a space.
_CASE_FOLD_TABLE = bytes(
    ord(chr(byte).lower() if chr(byte).isalnum() else " ") if byte < 0x80 else byte
    for byte in range(256)
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores and ties are reproducible across machines. Defaults to k1 = 0.8, b = 0.75."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, doc_freq: int, num_docs: int) -> int:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def length_norm(self, length: Column, num_docs: int, total_length: int) -> Column:
        """Return ``1 - b + b * length / mean length`` in percent. Uses a decimal, as the product can exceed 64 bits."""
        scaled_length = length.cast("decimal(19,0)") * (self.b_percent * num_docs)
        return 100 - self.b_percent + quotient(scaled_length, max(total_length, 1))

    def impact(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, in millionths of the term's IDF weight."""
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_norms)
        )


def search_top_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 10,
    scorer: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` ``docs`` (``doc_id``, ``text``) for each of the ``items`` (``item_id``, ``text``).

    The result has ``item_id``, ``rank``, ``doc_id`` and ``score``. Terms are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased, and a term repeated in an item counts each time. Only positive scores
    are returned, and ties are broken by ascending ``doc_id``. Texts are never truncated.

    A null or empty text has no terms: such an item matches nothing, and such a document is excluded from both results
    and statistics. ``docs`` is not deduplicated, so a duplicate row can be returned twice; a row with a null ``doc_id``
    counts in the statistics but is not returned. Items with a null ``item_id`` are ignored, and rows that share an id
    form one item from their distinct texts. If either input is empty, so is the result. Other columns are ignored.

    The texts of ``docs`` are scanned once per ``block_bytes`` of item text.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    item_texts = (
        items.select("item_id", sanitize_utf8("text"))
        .dropna(subset="item_id")
        .distinct()
    )
    item_blocks = _assign_item_blocks(item_texts, block_bytes)
    last_block = item_blocks.agg(F.max("block")).first()[0] or 0
    doc_texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))

    block_results = []
    for block in range(last_block + 1):
        block_items = (
            item_texts.join(item_blocks.where(F.col("block") == block), "item_id")
            .select("item", "text")
            .toArrow()
        )
        if len(block_items) or not block_results:
            block_results.append(_search_block(block_items, doc_texts, k, scorer))
    top_docs = top_n_per_group(
        union_by_name(*block_results), k, ["item"], [F.desc("score"), "doc_id"]
    )
    with_item_ids = lookup(top_docs, item_blocks.select("item", "item_id"), "item")
    return with_item_ids.select(
        "item_id", F.col("position").alias("rank"), "doc_id", "score"
    )


def terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize each text into case-folded terms."""
    data, offsets = to_utf8_buffers(texts)
    return words(from_utf8_buffers(data.tobytes().translate(_CASE_FOLD_TABLE), offsets))


@dataclass(frozen=True)
class InvertedIndex:
    """Inverted index in CSR layout: the postings of term id ``t`` run from ``offsets[t]`` up to ``offsets[t + 1]``.

    Posting ``i`` records that the term occurs ``repeats[i]`` times in the item ``items[slots[i]]``.
    """

    items: np.ndarray
    vocabulary: dict[str, int]
    offsets: np.ndarray
    slots: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, item_texts: pa.Table) -> "InvertedIndex":
        """Build an index from a table with a numeric ``item`` column and a ``text`` column."""
        items, row_slots = np.unique(item_texts["item"].to_numpy(), return_inverse=True)
        tokenized = terms(item_texts["text"].combine_chunks())
        term_ids, slots, term_freqs = _count_pairs(
            tokenized.ids, row_slots[tokenized.owners()]
        )
        vocabulary = {
            term: term_id
            for term_id, term in enumerate(tokenized.vocabulary.to_pylist())
        }
        return cls(
            items,
            vocabulary,
            lengths_to_offsets(np.bincount(term_ids, minlength=len(vocabulary))),
            slots,
            term_freqs,
        )

    def term_counts(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's ``length`` in terms, and the ids (``terms``) and ``counts`` of its indexed terms."""
        tokenized = terms(texts)
        distinct_terms = tokenized.vocabulary.to_numpy(zero_copy_only=False)
        token_ids = np.fromiter(
            (self.vocabulary.get(term, -1) for term in distinct_terms),
            np.int64,
            len(distinct_terms),
        )[tokenized.ids]
        doc_indices, term_ids, term_freqs = _count_pairs(
            tokenized.owners()[token_ids >= 0], token_ids[token_ids >= 0]
        )
        offsets = pa.array(
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)), pa.int32()
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (term_ids, term_freqs)
        ]
        return dict(
            zip(
                ("length", "terms", "counts"),
                [pa.array(tokenized.counts(), pa.int64()), *list_arrays],
            )
        )


class TopKHeaps:
    """A min-heap per item of its top ``k`` documents so far. The root of a full heap is the threshold for entry."""

    def __init__(self, items: np.ndarray, k: int):
        self._items, self._k = items, k
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in items]
        self._bars = np.ones(len(items), np.int64)
        self._bar_ids = np.full(len(items), np.iinfo(np.int64).max)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the heaps from ``scores[document, slot]``, with at most ``k`` pushes each even if duplicates tie."""
        rows, slots = self._contenders(doc_ids, scores)
        for slot, score, doc_id in zip(
            slots.tolist(), scores[rows, slots].tolist(), doc_ids[rows].tolist()
        ):
            heap = self._heaps[slot]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
            if len(heap) == self._k:
                self._bars[slot], self._bar_ids[slot] = heap[0][0], -heap[0][1]

    def _contenders(
        self, doc_ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and slots of each item's top ``k`` among the documents that meet its heap's threshold."""
        wins_tie = (scores == self._bars) & (doc_ids[:, None] <= self._bar_ids)
        rows, slots = np.nonzero((scores > self._bars) | wins_tie)
        order = np.lexsort([doc_ids[rows], -scores[rows, slots], slots])
        rows, slots = rows[order], slots[order]
        in_top_k = np.arange(len(slots)) - np.searchsorted(slots, slots) < self._k
        return rows[in_top_k], slots[in_top_k]

    def contents(self) -> pa.RecordBatch:
        """Return one row of ``item``, ``doc_id`` and ``score`` per heap entry."""
        entries = [
            (item, -neg_doc_id, score)
            for item, heap in zip(self._items, self._heaps)
            for score, neg_doc_id in heap
        ]
        return pa.record_batch(
            list(np.array(entries, np.int64).reshape(-1, 3).T),
            names=["item", "doc_id", "score"],
        )


def _assign_item_blocks(item_texts: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each ``item_id`` a numeric ``item`` key and a ``block``. Blocks exceed the limit by at most one item."""
    item_sizes = item_texts.groupBy("item_id").agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    cumulative_sizes = add_running_total(
        add_positions(item_sizes, ["item_id"]), "position", F.col("bytes"), "filled"
    )
    block = quotient(F.col("filled") - F.col("bytes"), block_bytes)
    return materialize(
        cumulative_sizes.select(
            "item_id", F.col("position").alias("item"), block.alias("block")
        )
    )


def _search_block(
    block_items: pa.Table, doc_texts: DataFrame, k: int, scorer: Bm25
) -> DataFrame:
    """Return every task's top ``k`` candidates for one block of items."""
    # Broadcast only plain values, so that executors can unpickle them without this library.
    broadcast_index = doc_texts.sparkSession.sparkContext.broadcast(
        vars(InvertedIndex.of(block_items))
    )

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = InvertedIndex(**broadcast_index.value)
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **index.term_counts(chunk["text"])}
            )

    term_counts = doc_texts.mapInArrow(
        count_terms, "doc_id long, length long, terms array<int>, counts array<int>"
    )
    candidates = materialize(
        _stream_top_k(
            materialize(term_counts.where("length > 0")), broadcast_index, k, scorer
        )
    )
    broadcast_index.unpersist()
    return candidates


def _stream_top_k(
    term_counts: DataFrame, broadcast_index: Broadcast, k: int, scorer: Bm25
) -> DataFrame:
    num_docs, total_length = term_counts.agg(F.count("*"), F.sum("length")).first()
    term_ids, doc_freqs = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
        .columns
    )
    idf = np.zeros(len(broadcast_index.value["vocabulary"]), np.int64)
    idf[term_ids.to_numpy()] = [
        scorer.weight(doc_freq, num_docs) for doc_freq in doc_freqs.to_pylist()
    ]

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = InvertedIndex(**broadcast_index.value)
        heaps = TopKHeaps(index.items, k)
        posting_list_lengths = np.diff(index.offsets)
        for batch in batches:
            doc_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
            postings_per_doc = np.bincount(
                doc_indices,
                posting_list_lengths[batch["terms"].flatten().to_numpy()],
                len(batch),
            )
            for row_slice in slice_by_size(
                postings_per_doc + len(index.items), _STRIP_CELLS
            ):
                heaps.offer(
                    batch[row_slice]["doc_id"].to_numpy(),
                    _compute_scores(batch[row_slice], index, idf, scorer),
                )
        yield heaps.contents()

    norm = scorer.length_norm(F.col("length"), num_docs, total_length or 0)
    rankable_docs = term_counts.dropna(subset="doc_id").select(
        "doc_id", norm.alias("norm"), "terms", "counts"
    )
    return rankable_docs.mapInArrow(
        score_partition, "item long, doc_id long, score long"
    )


def _compute_scores(
    batch: pa.RecordBatch, index: InvertedIndex, idf: np.ndarray, scorer: Bm25
) -> np.ndarray:
    """Return the document-by-item score matrix, accumulating each term's score over its posting list."""
    doc_indices = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["terms"]).to_numpy()
    )
    term_ids, term_freqs = (
        batch[name].flatten().to_numpy().astype(np.int64)
        for name in ("terms", "counts")
    )
    term_scores = idf[term_ids] * scorer.impact(
        term_freqs, batch["norm"].to_numpy()[doc_indices]
    )
    lengths = index.offsets[term_ids + 1] - index.offsets[term_ids]
    postings = concat_ranges(index.offsets[term_ids], lengths)
    scores = np.zeros((len(batch), len(index.items)), np.int64)
    flat_indices = (
        np.repeat(doc_indices * len(index.items), lengths) + index.slots[postings]
    )
    np.add.at(
        scores.reshape(-1),
        flat_indices,
        np.repeat(term_scores, lengths) * index.repeats[postings],
    )
    return scores


def _count_pairs(
    major_keys: np.ndarray, minor_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 32-bit integers, and the count of each pair."""
    pairs, counts = np.unique(
        major_keys.astype(np.int64) << 32 | minor_keys, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
