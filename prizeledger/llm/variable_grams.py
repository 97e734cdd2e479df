"""Find words at edit distance 1 using an inverted index of variable-length grams.

Implements Li, Wang and Yang, "VGRAM: improving performance of approximate queries on string collections using
variable-length grams", 2007. Frequent grams are extended to keep their posting lists selective. Each word has its own
bound on how many of its grams one edit can affect, and a match is missing from at most that many of its posting lists.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are padded on both sides so that their first and last characters appear in as many grams as the others.
PADDING = " "

# Grams are encoded as 64-bit polynomial hashes in this base, which exceeds every Unicode code point.
_BASE = np.uint64(0x110001)


@dataclass(frozen=True)
class Grams:
    """The hash (``code``) of the gram starting at each position of each word, and whether it is retained (``stays``).

    A single edit to a word can change or displace at most ``affected`` of its retained grams.
    """

    code: np.ndarray
    stays: np.ndarray
    affected: np.ndarray


@dataclass(frozen=True)
class GramDictionary:
    """A frequency-pruned trie of grams. From length ``shortest`` onward, only ``frequent`` grams have children."""

    frequent: np.ndarray
    shortest: int = 2
    longest: int = 4

    @classmethod
    def fit(
        cls,
        words: DataFrame,
        shortest: int = 2,
        longest: int = 4,
        min_share: float = 1e-3,
    ) -> "GramDictionary":
        """Count the grams in the ``word`` column. A gram is frequent if it starts at over ``min_share`` of positions.

        Fewer than ``1 / min_share`` grams of each length are collected to the driver, regardless of input size.
        """
        if not 0 < shortest < longest or min_share <= 0:
            raise ValueError(
                "Grams need 0 < shortest < longest, and a positive min_share."
            )
        padding = F.lit(PADDING * (longest - 1))
        num_positions = F.length("word") + longest - 1
        chars = words.select(
            F.split(F.concat(padding, "word", padding), "").alias("letters"),
            num_positions.alias("last"),
        )
        grams = [
            F.array_join(F.slice("letters", F.col("position"), size), "")
            for size in range(shortest, longest)
        ]
        counts = (
            chars.withColumn("position", F.explode(F.sequence(F.lit(1), "last")))
            .select(F.explode(F.array(*grams)).alias("gram"))
            .groupBy("gram")
            .count()
        )
        frequent = counts.where(
            F.col("count") > min_share * words.agg(F.sum(num_positions)).scalar()
        )
        return cls.of([row.gram for row in frequent.collect()], shortest, longest)

    @classmethod
    def of(
        cls, frequent: list[str], shortest: int = 2, longest: int = 4
    ) -> "GramDictionary":
        """Build a dictionary in which only the given ``frequent`` grams are extended."""
        codes = [
            np.polyval(np.array([1, *map(ord, gram)], np.uint64), np.array([_BASE]))[0]
            for gram in frequent
        ]
        return cls(np.unique(np.array([0, *codes], np.uint64)), shortest, longest)

    def decompose(self, code_points: np.ndarray) -> Grams:
        """Extract the longest gram at each position of each row, unless the previous gram subsumes it."""
        pad_width = self.longest - 1
        padded = np.pad(
            code_points.astype(np.uint64),
            [(0, 0), (pad_width, pad_width)],
            constant_values=ord(PADDING),
        )
        width = code_points.shape[1] + pad_width
        code = np.ones((len(code_points), width), np.uint64)
        size = np.zeros((len(code_points), width), np.int8)
        can_extend = np.ones(code.shape, bool)
        for offset in range(self.longest):
            if offset >= self.shortest:
                can_extend &= (
                    self.frequent.take(
                        np.searchsorted(self.frequent, code), mode="clip"
                    )
                    == code
                )
            code = np.where(
                can_extend, code * _BASE + padded[:, offset : offset + width], code
            )
            size += can_extend
        is_retained = np.diff(size, prepend=0) >= 0

        # An edit affects the grams that overlap it, and also the next gram if a longer one could subsume it.
        affected_counts = np.zeros((len(code_points), width + self.longest), np.int8)
        affected_counts[:, :width] = is_retained & (size < self.longest)
        for offset in range(self.longest):
            affected_counts[:, offset + 1 : offset + 1 + width] += is_retained & (
                size > offset
            )
        return Grams(code, is_retained, affected_counts.max(axis=1))


def find_candidate_pairs(
    grams: Grams, is_shorter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each full-length word with the words missing from at most ``grams.affected`` of its posting lists.

    The remaining words are one character shorter. A posting list is a bitmap of the words with a gram at a position.
    A shorter word is also indexed at the next position, since a deletion could have shifted the gram from there.
    """
    width = grams.code.shape[1]
    keys = grams.code * _BASE + np.arange(width, dtype=np.uint64)
    is_shifted = grams.stays & is_shorter[:, None]
    unique_keys, posting_ids = np.unique(
        np.append(keys[grams.stays], keys[is_shifted] + 1), return_inverse=True
    )
    word_ids = np.append(np.nonzero(grams.stays)[0], np.nonzero(is_shifted)[0])
    # The extra posting list contains every word and is a placeholder for grams that are not retained.
    postings = np.zeros((len(unique_keys) + 1, (len(is_shorter) + 63) // 64), np.uint64)
    np.bitwise_or.at(
        postings,
        (posting_ids, word_ids // 64),
        np.uint64(1) << (word_ids % 64).astype(np.uint64),
    )
    postings[-1] = np.bitwise_or.reduce(postings)
    gram_posting_ids = np.full(keys.shape, -1)
    gram_posting_ids[grams.stays] = posting_ids[: np.count_nonzero(grams.stays)]

    probes = np.flatnonzero(~is_shorter)
    # Layer n holds the words missing from at most n of the probe's posting lists merged so far.
    layers = np.tile(postings[-1], (grams.affected.max() + 1, len(probes), 1))
    for position in range(width):
        bitmaps = postings[gram_posting_ids[probes, position]]
        for misses in reversed(range(len(layers))):
            layers[misses] &= bitmaps
            if misses:
                layers[misses] |= layers[misses - 1]
    candidates = layers[grams.affected[probes], np.arange(len(probes))]
    rows, blocks = np.nonzero(candidates)
    as_bytes = candidates[rows, blocks, None].astype("<u8").view(np.uint8)
    hits, bits = np.nonzero(np.unpackbits(as_bytes, axis=1, bitorder="little"))
    return probes[rows[hits]], 64 * blocks[hits] + bits


def find_edit_positions(
    longer: np.ndarray, other: np.ndarray, is_shorter: np.ndarray
) -> np.ndarray:
    """Return the first mismatch position for each pair of code point rows at edit distance 1, and -1 otherwise."""
    differs = longer != other
    differs[:, -1] |= is_shorter
    position = differs.argmax(axis=1)
    aligned = np.where(is_shorter[:, None], other[:, :-1], other[:, 1:])
    differs_later = (longer[:, 1:] != aligned) & (
        np.arange(aligned.shape[1]) >= position[:, None]
    )
    return np.where(differs.any(axis=1) & ~differs_later.any(axis=1), position, -1)
