"""Relative Lempel-Ziv parsing of word sequences against one indexed reference block.

A passage is greedily split into factors, each the longest match in the reference from that position (Kuruppu,
Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes for large-scale storage and retrieval", 2010). A
window that occurs in the reference either lies inside one factor, which is then at least a window long, or spans
the boundary between two and is looked up separately. Parsing is vectorized across all passages in a task.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from prizeledger.llm.batches import lengths_to_offsets, concat_ranges

# Sentinels that terminate reference passages and input passages. They differ, so no match crosses a passage end.
_REFERENCE_SENTINEL = -1
_PASSAGE_SENTINEL = -2


class Factors(NamedTuple):
    """Passage spans, each with its ``start``, its ``source`` position in the reference and its ``length``."""

    start: np.ndarray
    source: np.ndarray
    length: np.ndarray

    def where(self, selector: np.ndarray) -> "Factors":
        """Select factors by boolean mask or index array."""
        return Factors(*[field[selector] for field in self])


class Passages:
    """Concatenated sequences of word ids. Passage ``i`` spans ``starts[i]`` to ``ends[i]`` (exclusive)."""

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        window: int,
        sentinel: int = _PASSAGE_SENTINEL,
    ):
        self.starts = lengths_to_offsets(lengths + 1)[:-1]
        self.ends = self.starts + lengths
        padded_ids = np.append(
            np.insert(ids, lengths_to_offsets(lengths)[1:], sentinel),
            [sentinel] * window,
        )
        # The window of word ids starting at each position.
        self.windows = sliding_window_view(padded_ids.astype(np.int32), window)

    def keys(self, positions: np.ndarray | slice) -> np.ndarray:
        """Return the windows at ``positions`` as byte strings, which act as sort keys for the suffixes there."""
        windows = np.ascontiguousarray(self.windows[positions])
        return windows.view(f"S{windows.shape[1] * windows.itemsize}")[:, 0]


class ReferenceBlock(Passages):
    """Passages indexed by a suffix array. Windows must be unique, so suffixes can be sorted by their first window."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, window: int):
        super().__init__(ids, lengths, window, _REFERENCE_SENTINEL)
        self.window = window
        self._suffixes = np.argsort(self.keys(slice(None)), kind="stable")
        self._sorted_keys = self.keys(self._suffixes)

    def copies(self, passages: Passages) -> Factors:
        """Return matches at least one window long that together cover every window shared with the reference."""
        factors = self.parse(passages)
        boundary_matches = self._longest_matches(
            passages, self._across_boundaries(factors)
        )
        matches = Factors(*map(np.concatenate, zip(factors, boundary_matches)))
        return matches.where(matches.length >= self.window)

    def parse(self, passages: Passages) -> Factors:
        """Return the greedy factors in order. A word missing from the reference yields a factor of length 0."""
        positions = passages.starts
        ends = passages.ends
        factor_batches = []
        while not factor_batches or len(positions):
            factor_batches.append(self._longest_matches(passages, positions))
            positions = positions + np.maximum(factor_batches[-1].length, 1)
            positions, ends = positions[positions < ends], ends[positions < ends]
        factors = Factors(*map(np.concatenate, zip(*factor_batches)))
        return factors.where(np.argsort(factors.start))

    def _across_boundaries(self, factors: Factors) -> np.ndarray:
        """Return the positions of windows that begin after the start of one factor and end in the next.

        A shared window cannot extend further, or the next factor would have been longer.
        """
        boundary = factors.start[1:]
        first = np.maximum(factors.start[:-1], boundary - self.window) + 1
        last = np.minimum(boundary + factors.length[1:] - self.window, boundary - 1)
        return concat_ranges(first, np.maximum(last - first + 1, 0))

    def _longest_matches(self, passages: Passages, positions: np.ndarray) -> Factors:
        """Find the longest match at each position. It is always with one of the two neighbours in the suffix array."""
        rank = np.searchsorted(self._sorted_keys, passages.keys(positions))
        left, right = (
            self._suffixes.take(rank + shift, mode="clip") for shift in (-1, 0)
        )
        left_lcp, right_lcp = (
            self._common_lengths(passages, positions, sources)
            for sources in (left, right)
        )
        return Factors(
            positions,
            np.where(left_lcp > right_lcp, left, right),
            np.maximum(left_lcp, right_lcp),
        )

    def _common_lengths(
        self, passages: Passages, positions: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        lengths = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        while len(active):
            offsets = lengths[active]
            is_equal = (
                passages.windows[positions[active] + offsets]
                == self.windows[sources[active] + offsets]
            )
            is_full_match = is_equal.all(axis=1)
            lengths[active] += np.where(
                is_full_match, self.window, is_equal.argmin(axis=1)
            )
            active = active[is_full_match]
        return lengths
