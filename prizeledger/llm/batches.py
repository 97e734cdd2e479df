"""Helpers for tokenizing Arrow batches of text inside a Spark task.

Texts are processed in chunks of a few megabytes. Tokens are dictionary-encoded, so expensive work
runs once per distinct token and the results are gathered by index.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from prizeledger.session import ARROW_BATCH_SETTINGS, settings

CHUNK_BYTES = 2 << 20

# Fixed size added to each row's text length, which caps the row count of a chunk of short texts.
_ROW_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: text ``i`` consists of ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run with the Arrow batch size from ``build_session``, unless its session already sets one.

    The session configuration is restored when the job returns.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with settings(
            spark,
            {
                key: spark.conf.get(key, None) or default
                for key, default in ARROW_BATCH_SETTINGS.items()
            },
        ):
            return job(spark, *args, **kwargs)

    return wrapper


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks holding about :data:`CHUNK_BYTES` of ``column`` each. Rows are never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, CHUNK_BYTES))


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into consecutive slices whose ``sizes`` sum to about ``target_size``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def map_in_chunks(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to the texts chunk by chunk, producing one value per text."""
    return pa.concat_arrays(
        [
            func(chunk["text"])
            for chunk in iter_chunks([pa.record_batch({"text": texts})])
        ]
    )


def words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text has no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
    offsets = token_lists.offsets.to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(ids, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def find_run_bounds(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values. Runs never cross ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`to_utf8_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def cut(
    data: np.ndarray, offsets: np.ndarray, is_token_start: np.ndarray
) -> TokenizedTexts:
    """Losslessly split the texts from :func:`to_utf8_buffers` before each byte flagged in ``is_token_start``."""
    is_boundary = np.append(is_token_start, True)
    is_boundary[offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    encoded = from_utf8_buffers(data, token_offsets).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(token_offsets, offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive segments of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` delimited by ``offsets``. Empty segments reduce to zero."""
    is_nonempty = np.diff(offsets) > 0
    reduced = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    reduced[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    return reduced
