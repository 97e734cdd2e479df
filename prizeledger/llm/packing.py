"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Segments are placed longest first, each into the
sequence with the least remaining capacity that fits it (Ding et al., "Fewer truncations improve language
modeling", 2024). Each task packs its own partition, one bounded-size pool at a time, so no shuffle is needed.

A packed dataset is a directory. For each pool, ``matrices/`` contains

- ``<name>.npy``: the token ids, one sequence per row, padded with the end-of-text id;
- ``<name>.npz``: ``position_ids`` of the same shape, which reset at each segment, and ``cu_seqlens``, the
  cumulative segment lengths over the flattened matrix. A row's padding counts as a segment in both.

``index/`` is a Parquet table that maps each document segment to its location in the matrices.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from prizeledger.llm.batches import iter_chunks, lengths_to_offsets
from prizeledger.llm.columns import sanitize_utf8
from prizeledger.llm.files import (
    create_file,
    resolve_folder_uri,
    generate_file_name,
    open_file,
)
from prizeledger.llm.tokenizing import (
    Tokenizer,
    default_vocabulary_path,
    tokenizer_factory,
)

_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "partition": pa.int32(),
        "pool": pa.int32(),
        "row": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        "cu_seqlens": pa.list_(pa.int32()),
    }
)

# The document id, the segment's token offset within the document, and the segment's tokens.
Segment = tuple[int | None, int, np.ndarray]


def write_packed(
    docs: DataFrame,
    path: str,
    seq_length: int = 2048,
    vocabulary_path: str | None = None,
    pool_tokens: int = 1 << 23,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to a new directory as sequences of ``seq_length`` ids.

    Every document ends with the end-of-text id, and a null or empty text yields only that id. A document longer than
    a sequence is split into full sequences and a remainder; no tokens are dropped. Duplicate rows are each packed,
    null ids are preserved, and other columns are ignored. Segments of equal length are placed in input order.
    Empty input yields no sequences.
    """
    if seq_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    matrices_uri = resolve_folder_uri(docs.sparkSession, f"{path}/matrices")
    create_tokenizer = tokenizer_factory(vocabulary_path or default_vocabulary_path())

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = create_tokenizer()
        for pool_index, pool in enumerate(
            _iter_pools(_iter_segments(batches, tokenizer, seq_length), pool_tokens)
        ):
            bins = best_fit_decreasing(
                [len(tokens) for _, _, tokens in pool], seq_length
            )
            sequences = [[pool[item] for item in items] for items in bins]
            pool_metadata = {
                "file": generate_file_name(),
                "partition": TaskContext.get().partitionId(),
                "pool": pool_index,
            }
            _write_matrices(
                matrices_uri, pool_metadata["file"], sequences, seq_length, tokenizer
            )
            index_rows = [
                {**pool_metadata, "row": row, **_build_sequence_metadata(segments)}
                for row, segments in enumerate(sequences)
            ]
            yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))
    texts.mapInArrow(pack_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{path}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: one row per sequence, keyed by ``partition``, ``pool`` and ``row``, and stored in ``file``.

    Segment ``i`` occupies positions ``cu_seqlens[i]`` up to but excluding ``cu_seqlens[i + 1]``, and holds the tokens
    of ``doc_ids[i]`` starting at ``doc_offsets[i]``. The remaining positions are padding.
    """
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Read the index with each sequence's ``input_ids``, as the little-endian bytes of its matrix row."""
    matrices_uri = resolve_folder_uri(spark, f"{path}/matrices")

    def add_input_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for file_name, group in groupby(batch["file"].to_pylist()):
                rows = batch.slice(start, len(list(group)))
                start += len(rows)
                with open_file(matrices_uri, f"{file_name}.npy") as file:
                    token_ids = np.load(io.BytesIO(file.read()))
                yield rows.append_column(
                    "input_ids",
                    pa.array(
                        [token_ids[row].tobytes() for row in rows["row"].to_numpy()]
                    ),
                )

    return read_index(spark, path).mapInArrow(
        add_input_ids, from_arrow_schema(_INDEX_SCHEMA).add("input_ids", "binary")
    )


class CapacityTree:
    """Open bins indexed by remaining capacity, using a segment tree whose nodes hold their subtree's maximum.

    There is one leaf per capacity value, so a search takes O(log capacity) regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def put(self, bin_index: int, remaining: int) -> None:
        """Insert a bin, keyed by its remaining capacity."""
        self._bins.setdefault(remaining, []).append(bin_index)
        self._update(remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting bin for ``size`` and return its index and remaining capacity, or None if no bin fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= size else 2 * node + 1
        remaining = node - self._leaves
        bin_index = self._bins[remaining].pop()
        self._update(remaining)
        return bin_index, remaining

    def _update(self, remaining: int) -> None:
        max_remaining = self._most_room
        node = self._leaves + remaining
        max_remaining[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            max_remaining[node] = max(
                max_remaining[2 * node], max_remaining[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return the item indices in each bin. Sizes must be between 1 and ``capacity``."""
    open_bins, bins = CapacityTree(capacity), []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index, remaining = open_bins.take(sizes[item]) or (len(bins), capacity)
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if remaining > sizes[item]:
            open_bins.put(bin_index, remaining - sizes[item])
    return bins


def _iter_segments(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, seq_length: int
) -> Iterator[Segment]:
    for chunk in iter_chunks(batches):
        token_ids, offsets = tokenizer.encode(chunk["text"])
        terminated_ids = np.insert(
            token_ids.astype(tokenizer.id_type), offsets[1:], tokenizer.end_id
        )
        doc_bounds = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, doc_start, doc_end in zip(
            chunk["doc_id"].to_pylist(), doc_bounds, doc_bounds[1:]
        ):
            for start in range(doc_start, doc_end, seq_length):
                yield doc_id, start - doc_start, terminated_ids[
                    start : min(start + seq_length, doc_end)
                ]


def _iter_pools(
    segments: Iterable[Segment], pool_tokens: int
) -> Iterator[list[Segment]]:
    pool, pool_size = [], 0
    for segment in segments:
        pool.append(segment)
        # Count a minimum size per segment, because overhead dominates the memory use of very short ones.
        pool_size += max(len(segment[2]), 32)
        if pool_size >= pool_tokens:
            yield pool
            pool, pool_size = [], 0
    if pool:
        yield pool


def _build_sequence_metadata(segments: Sequence[Segment]) -> dict:
    doc_ids, doc_offsets, tokens = zip(*segments)
    return {
        "doc_ids": doc_ids,
        "doc_offsets": doc_offsets,
        "cu_seqlens": [0, *accumulate(map(len, tokens))],
    }


def _write_matrices(
    matrices_uri: str,
    file_name: str,
    sequences: Sequence[Sequence[Segment]],
    seq_length: int,
    tokenizer: Tokenizer,
) -> None:
    padding = np.full(seq_length, tokenizer.end_id, tokenizer.id_type)
    positions = np.arange(seq_length, dtype=np.min_scalar_type(seq_length))
    spans = []
    for segments in sequences:
        segment_tokens = [tokens for _, _, tokens in segments]
        spans += filter(
            len, [*segment_tokens, padding[sum(map(len, segment_tokens)) :]]
        )
    ids_buffer = io.BytesIO()
    layout_buffer = io.BytesIO()
    np.save(ids_buffer, np.concatenate(spans).reshape(-1, seq_length))
    np.savez_compressed(
        layout_buffer,
        position_ids=np.concatenate([positions[: len(span)] for span in spans]).reshape(
            -1, seq_length
        ),
        cu_seqlens=lengths_to_offsets(np.fromiter(map(len, spans), np.int64)),
    )
    for suffix, buffer in ((".npy", ids_buffer), (".npz", layout_buffer)):
        with create_file(matrices_uri, file_name + suffix) as file:
            file.write(buffer.getbuffer())
