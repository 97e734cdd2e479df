"""Shingle sets and their MinHash signatures, computed with one-permutation hashing.

Every shingle is hashed once. The hash range is split into bins, and the signature holds the minimum hash in
each bin (Li, Owen and Zhang, 2012). An empty bin probes the other bins in its own pseudorandom order and
copies the first non-empty one (Shrivastava, "Optimal densification for fast and accurate minwise hashing",
2017). The probability that two sets collide in a bin then equals their Jaccard similarity.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from prizeledger.llm.batches import iter_chunks, lengths_to_offsets, words


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with shingles of ``shingle_words`` words and ``bands`` bands of ``band_bins`` bins each.

    With the defaults, two sets with Jaccard similarity 0.75 share no band with a probability of about 2e-6.
    """

    shingle_words: int = 5
    bands: int = 48
    band_bins: int = 5

    def sketches(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, a 128-bit ``digest`` of the shingle set, and ``buckets``, one per band."""

        def compute_sketches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                shingle_sets = self.shingle_sets(chunk["text"])
                columns = {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": _to_list_array(
                        self.buckets(self.signatures(shingle_sets))
                    ),
                }
                yield pa.record_batch(columns)

        return docs.mapInArrow(
            compute_sketches,
            "doc_id long, n_shingles long, digest binary, buckets array<long>",
        )

    def sets(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and full set of ``shingles``."""

        def compute_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shingles": _to_list_array(self.shingle_sets(chunk["text"])),
                    }
                )

        return docs.mapInArrow(compute_shingles, "doc_id long, shingles array<long>")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle is padded."""
        tokenized = words(pc.ascii_lower(texts))
        pad_width = self.shingle_words - 1
        # Zeros after each text stop shingles from crossing into the next text, and pad a short text to one shingle.
        padded = np.zeros(len(tokenized.ids) + pad_width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(tokenized.ids)) + pad_width * tokenized.owners()] = (
            tokenized.hashes()[tokenized.ids]
        )
        hashes = _combine_hashes(
            [
                padded[shift : len(padded) - pad_width + shift]
                for shift in range(self.shingle_words)
            ]
        )
        starts = tokenized.offsets[:-1] + pad_width * np.arange(len(texts))
        ends = starts + np.maximum(
            tokenized.counts() - pad_width, tokenized.counts() > 0
        )
        return [
            _unique_hashes(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of densified bin minima per sorted shingle set, or zeros for an empty set."""
        num_bins = self.bands * self.band_bins
        lower_edges = np.arange(num_bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // num_bins
        )
        minima = np.zeros((len(shingle_sets), num_bins), np.uint64)
        bin_offsets = np.zeros((len(shingle_sets), num_bins + 1), np.int64)
        for row, hashes in enumerate(shingle_sets):
            if len(hashes):
                bin_offsets[row, :-1], bin_offsets[row, -1] = hashes.searchsorted(
                    lower_edges
                ), len(hashes)
                minima[row] = hashes.take(bin_offsets[row, :-1], mode="clip")
        is_filled = np.diff(bin_offsets) > 0

        rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        probe_orders = (
            _splitmix64_finalize(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64))
            .reshape(num_bins, num_bins)
            .argsort(axis=0)
        )
        for probes in probe_orders:
            source_bins = probes[empty_bins]
            found = is_filled[rows, source_bins]
            minima[rows[found], empty_bins[found]] = minima[
                rows[found], source_bins[found]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
        return minima

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature, together with the band index, into an LSH bucket key."""
        columns = [
            signatures[:, offset :: self.band_bins] for offset in range(self.band_bins)
        ]
        return _combine_hashes([*columns, np.arange(self.bands, dtype=np.uint64)])


def alike(intersection_size, size_sum, min_percent: int):
    """Check whether Jaccard similarity is at least ``min_percent``, in integers. Accepts columns or arrays."""
    return (100 + min_percent) * intersection_size >= min_percent * size_sum


def _combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine arrays of hashes element-wise into order-sensitive hashes."""
    multipliers = _splitmix64_finalize(
        np.arange(1, len(parts) + 1, dtype=np.uint64)
    ) | np.uint64(1)
    return _splitmix64_finalize(
        sum(part * multiplier for part, multiplier in zip(parts, multipliers))
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer with its standard constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def _to_list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(rows).view(np.int64)
    )
