"""Normalize leetspeak, spaced-out words and repeated letters with a noisy-channel model.

Each character of an ambiguous word has several candidates: keep it, delete it, or substitute a lookalike letter.
The candidates form a lattice. The Viterbi algorithm finds the path that minimizes the cost under a character
language model, trained on the corpus, plus the channel cost of each candidate. Decoding is vectorized across all
ambiguous words in a batch.
"""

import string
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.llm.batches import (
    TokenizedTexts,
    map_in_chunks,
    iter_chunks,
    cut,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    slice_by_size,
    from_utf8_buffers,
    to_utf8_buffers,
    words,
)
from prizeledger.llm.columns import sanitize_utf8

# Leetspeak digits and symbols, mapped to the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a",
    "е": "e",
    "к": "k",
    "м": "m",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "α": "a",
    "ε": "e",
    "ι": "i",
    "κ": "k",
    "ν": "vn",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "uy",
}
# Characters inserted between letters to break up a word: space, punctuation, soft hyphen and zero-width characters.
SEPARATORS = " *,-./_~\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Channel costs, as negative log-probabilities.
_LOOKALIKE_COST = 2.0
_TRAILING_SYMBOL_COST = 5.0
_DROPPED_SEPARATOR_COST = 1.0
_BREAK_INSIDE_WORD_COST = 2.5
_LEADING_SYMBOL_COST = 6.0
_DOUBLED_LETTER_COST = 8.0
_STRETCHED_LETTER_COST = 0.5
_STRAY_SPACE_COST = 11.0

# The model's symbols are 0 for a word boundary, 1 to 26 for a to z, and five buckets for all other letters.
# It predicts each symbol from the previous three in the same word, so the model size is fixed.
_BITS_PER_SYMBOL = 5
_NUM_SYMBOLS = 1 << _BITS_PER_SYMBOL
_NGRAM_ORDER = 4
_NUM_STATES = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)

_PLAIN_WORD_PATTERN = r"^\pP?[\pL\pM]+\pP?$"

# Approximate number of code points per decoding batch. A lattice is never split across batches.
_BATCH_CODE_POINTS = 1 << 15


def _build_lookup_table(values: dict[str, int]) -> np.ndarray:
    """Build a lookup table over the Basic Multilingual Plane. The last entry covers all higher code points."""
    table = np.zeros(1 << 16, np.uint8)
    table[list(map(ord, values))] = list(values.values())
    return table


_SYMBOL_TABLE = _build_lookup_table(
    {
        chr(code_point): 27 + code_point % 5
        for code_point in range(1 << 16)
        if unicodedata.category(chr(code_point))[0] in "LM"
    }
    | {letter: symbol for symbol, letter in enumerate(string.ascii_lowercase, 1)}
)
_SUBSTITUTION_TABLES = [
    _build_lookup_table(
        {
            char: ord(letters[n])
            for char, letters in (LOOKALIKES | HOMOGLYPHS).items()
            if len(letters) > n
        }
    )
    for n in range(2)
]
_IS_SEPARATOR = _build_lookup_table(dict.fromkeys(SEPARATORS, 1))


@dataclass(frozen=True)
class Deobfuscator:
    """Noisy-channel decoder backed by a character n-gram model.

    ``costs[state, symbol]`` is the negative log-probability of a symbol given the three encoded in ``state``.
    """

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the model on the unobfuscated words in ``text``. Collects at most 32 ** 4 counts to the driver."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = sum(
                (count_ngrams(chunk["text"]) for chunk in iter_chunks(batches)),
                np.zeros(_NUM_STATES * _NUM_SYMBOLS),
            )
            yield pa.record_batch(
                {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial_counts = docs.select(sanitize_utf8("text")).mapInArrow(
            count_partition, "gram long, count double"
        )
        ngrams, counts = partial_counts.groupBy("gram").sum("count").toArrow().columns
        return cls.from_counts(
            np.bincount(
                ngrams.to_numpy(), counts.to_numpy(), _NUM_STATES * _NUM_SYMBOLS
            )
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Deobfuscator":
        """Build a model from n-gram counts, using interpolated Witten-Bell smoothing."""
        probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for order in range(1, _NGRAM_ORDER + 1):
            ngram_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
            num_types = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            probabilities = (ngram_counts + num_types * probabilities) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_types
            )
        costs = (
            -np.log(probabilities).reshape(_NUM_STATES, _NUM_SYMBOLS).astype(np.float32)
        )
        costs[0, 0] = 0
        return cls(costs)

    def restored(self, text_col: str = "text", letters_only: bool = False) -> Column:
        """Apply :meth:`restore` to a column as an Arrow UDF."""

        @F.arrow_udf("string")
        def restore(texts: pa.Array) -> pa.Array:
            return map_in_chunks(
                texts, lambda chunk: self.restore(chunk, letters_only).cast(pa.string())
            )

        return restore(sanitize_utf8(text_col))

    def restore(self, texts: pa.Array, letters_only: bool = False) -> pa.Array:
        """Return the most likely unobfuscated spelling of each text, in lowercase.

        ``letters_only`` replaces all non-letters with spaces. Otherwise, words without letters, such as numbers,
        are unchanged. Full-width Latin letters are converted to ASCII, and nulls become empty strings. Texts and
        words are never truncated.
        """
        data, byte_offsets = to_utf8_buffers(texts)
        segments = cut(data, byte_offsets, _find_segment_starts(data, byte_offsets))
        code_points, offsets = _to_code_points(pc.utf8_lower(segments.vocabulary))
        code_points[(code_points >= ord("ａ")) & (code_points <= ord("ｚ"))] -= ord(
            "ａ"
        ) - ord("a")
        self._decode(code_points, offsets)
        code_points, offsets = (
            code_points[code_points >= 0],
            lengths_to_offsets(code_points >= 0)[offsets],
        )
        merge_indices = self._broken_words(segments, code_points, offsets)
        if letters_only:
            code_points[_SYMBOL_TABLE.take(code_points, mode="clip") == 0] = ord(" ")
        decoded, starts = to_utf8_buffers(
            _from_code_points(code_points, offsets).take(segments.ids)
        )
        stray_spaces = starts[merge_indices + 1] - 1
        text_starts = starts[segments.offsets]
        return from_utf8_buffers(
            np.delete(decoded, stray_spaces),
            text_starts - np.searchsorted(stray_spaces, text_starts),
        )

    def _broken_words(
        self, segments: TokenizedTexts, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the indices of decoded segments that cost less when merged with the next one, dropping the space.

        The model's context is three symbols, so the decision depends only on the three on each side of the space.
        """
        starts = offsets[:-1]
        ends = offsets[1:]
        context = range(_NGRAM_ORDER - 1)
        padded = np.append(code_points, 0)

        def get_symbols(positions: np.ndarray) -> np.ndarray:
            return _SYMBOL_TABLE.take(
                padded[
                    np.where((positions >= starts) & (positions < ends), positions, -1)
                ],
                mode="clip",
            )

        def compute_cost(symbols: list[np.ndarray], state: np.ndarray) -> np.ndarray:
            cost, in_word = 0, True
            for symbol in symbols:
                cost = cost + in_word * self.costs[state, symbol]
                state = _next_state(state, symbol)
                in_word &= symbol > 0
            return cost

        initial_state = np.zeros_like(starts)
        suffix_state = reduce(
            _next_state,
            [get_symbols(ends - _NGRAM_ORDER + n) for n in context],
            initial_state,
        )
        prefix_symbols = [get_symbols(starts + n) for n in context]
        end_cost = np.where(
            (suffix_state > 0) & (padded[ends - 1] == ord(" ")),
            self.costs[suffix_state, 0],
            -np.inf,
        )
        start_cost = np.where(
            prefix_symbols[0] > 0, compute_cost(prefix_symbols, initial_state), -np.inf
        )

        savings = (
            end_cost[segments.ids[:-1]]
            + start_cost[segments.ids[1:]]
            - _STRAY_SPACE_COST
        )
        candidates = np.flatnonzero(savings > 0)
        merged_cost = compute_cost(
            [symbols[segments.ids[candidates + 1]] for symbols in prefix_symbols],
            suffix_state[segments.ids[candidates]],
        )
        return np.setdiff1d(
            candidates[merged_cost < savings[candidates]], segments.offsets - 1
        )

    def _decode(self, code_points: np.ndarray, offsets: np.ndarray) -> None:
        """Overwrite each ambiguous segment in place with its best path, marking deleted code points with -1."""
        is_letter = _SYMBOL_TABLE.take(code_points, mode="clip") > 0
        is_lookalike = _get_lookalikes(code_points, offsets)[0] > 0
        is_repeat_or_split = (code_points == np.roll(code_points, 1)) | (
            is_letter & (np.roll(_IS_SEPARATOR.take(code_points, mode="clip"), 1) > 0)
        )
        is_repeat_or_split[offsets[:-1]] = False
        has_alternative, has_letter = (
            reduce_segments(np.logical_or, mask, offsets)
            for mask in (is_lookalike | is_repeat_or_split, is_letter)
        )
        ambiguous_ids = np.flatnonzero(has_alternative & has_letter)
        all_lengths = np.diff(offsets)
        ambiguous_ids = ambiguous_ids[
            np.argsort(all_lengths[ambiguous_ids], kind="stable")
        ]
        for batch in slice_by_size(all_lengths[ambiguous_ids], _BATCH_CODE_POINTS):
            batch_ids = ambiguous_ids[batch]
            positions = concat_ranges(offsets[batch_ids], all_lengths[batch_ids])
            lengths = all_lengths[batch_ids]
            code_points[positions] = self.best_paths(
                *build_lattice(code_points[positions], lengths), lengths
            )

    def best_paths(
        self, candidates: np.ndarray, channel_costs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi without pruning over concatenated lattices and return the best candidate at each position.

        After three unambiguous positions, all paths converge on the same state. The next span starts from that
        state and is decoded in parallel with the others, so a lattice takes no more steps than its longest span.
        """
        offsets = lengths_to_offsets(lengths)
        is_lattice_end = np.zeros(offsets[-1], bool)
        is_lattice_end[offsets[1:] - 1] = True
        is_unambiguous = (
            ~np.isfinite(channel_costs[:, 1:]).any(axis=1) & ~is_lattice_end
        )
        symbols = _SYMBOL_TABLE.take(candidates[:, 0], mode="clip")
        lags = range(_NGRAM_ORDER - 2, -1, -1)
        is_converged = np.logical_and.reduce(
            [np.roll(is_unambiguous, lag) for lag in lags]
        )
        is_span_end = is_lattice_end | is_converged
        # Each path is keyed by its next position and model state, and tracks its cumulative cost.
        position = np.flatnonzero(np.roll(is_span_end, 1))
        state = reduce(
            _next_state,
            [symbols.take(position - 1 - lag, mode="wrap") for lag in lags],
            0 * position,
        )
        state = state * is_converged[position - 1]
        cost = np.zeros(len(position))
        active = np.arange(len(position))
        backpointers = []
        while len(active):
            source, arc = np.nonzero(np.isfinite(channel_costs[position]))
            position, state, candidate = (
                position[source],
                state[source],
                candidates[position[source], arc],
            )
            symbol = _SYMBOL_TABLE.take(candidate, mode="clip")
            emits = candidate >= 0
            is_finished = is_span_end[position]
            cost = (
                cost[source]
                + channel_costs[position, arc]
                + emits * self.costs[state, symbol]
            )
            state = np.where(emits, _next_state(state, symbol), state)
            cost = cost + is_lattice_end[position] * self.costs[state, 0]
            state = state * ~is_finished

            path_key = position * _NUM_STATES + state
            order = np.lexsort([cost, path_key])
            best = order[np.diff(path_key[order], prepend=-1) != 0]
            backpointers.append((active[source[best]], position[best], candidate[best]))
            active = np.flatnonzero(~is_finished[best])
            position, state, cost = (
                position[best[active]] + 1,
                state[best[active]],
                cost[best[active]],
            )

        decoded = np.empty(offsets[-1], candidates.dtype)
        paths = active
        for parents, positions, outputs in reversed(backpointers):
            paths = np.concatenate([paths, np.flatnonzero(is_span_end[positions])])
            decoded[positions[paths]] = outputs[paths]
            paths = parents[paths]
        return decoded


def build_lattice(
    code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates and their channel costs for each code point of the concatenated segments.

    The candidates are the character itself, deletion (-1), and up to two lookalike letters. Candidates that do
    not apply have infinite cost.
    """
    offsets = lengths_to_offsets(lengths)
    lookalikes = _get_lookalikes(code_points, offsets)
    is_letter = _SYMBOL_TABLE.take(code_points, mode="clip") > 0
    is_letter_like = is_letter | (lookalikes[0] > 0)
    is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
    letter_like_cumsum = lengths_to_offsets(is_letter_like)
    alnum_cumsum = lengths_to_offsets(is_letter | (is_letter_like & is_digit))
    word_continues = np.repeat(alnum_cumsum[offsets[1:]], lengths) > alnum_cumsum[1:]
    is_inside_word = (
        np.repeat(letter_like_cumsum[offsets[:-1]], lengths) < letter_like_cumsum[:-1]
    ) & word_continues

    is_repeat = (code_points == np.roll(code_points, 1)) & (
        is_letter | (is_letter_like & (word_continues | is_digit))
    )
    is_repeat[offsets[:-1]] = False
    is_stretched = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_inner_separator = is_inside_word & (
        _IS_SEPARATOR.take(code_points, mode="clip") > 0
    )
    keep_cost = np.select(
        [is_letter, is_letter_like & word_continues, is_inside_word | is_digit],
        [0, _LEADING_SYMBOL_COST, _BREAK_INSIDE_WORD_COST],
    )
    deletion_cost = np.select(
        [is_inner_separator, is_stretched, is_repeat],
        [_DROPPED_SEPARATOR_COST, _STRETCHED_LETTER_COST, _DOUBLED_LETTER_COST],
        np.inf,
    )
    substitution_cost = np.where(
        word_continues | is_digit | is_letter, _LOOKALIKE_COST, _TRAILING_SYMBOL_COST
    )
    costs = [
        keep_cost,
        deletion_cost,
        *[
            np.where(candidate > 0, substitution_cost, np.inf)
            for candidate in lookalikes
        ],
    ]
    return np.stack(
        [code_points, np.full_like(code_points, -1), *lookalikes], axis=1
    ), np.stack(costs, axis=1)


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count how often each symbol follows each state in the unobfuscated words of ``texts``."""
    tokens = words(texts)
    is_plain = pc.match_substring_regex(
        tokens.vocabulary, _PLAIN_WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    weights = np.bincount(tokens.ids, minlength=len(is_plain)) * is_plain
    code_points, offsets = _to_code_points(pc.utf8_lower(tokens.vocabulary))
    symbols = np.insert(
        _SYMBOL_TABLE.take(code_points, mode="clip"), offsets[1:], 0
    ).astype(np.int32)
    state = np.zeros_like(symbols)
    for _ in range(_NGRAM_ORDER - 1):
        state = np.roll(_next_state(state, symbols), 1)
    counts = np.bincount(
        state << _BITS_PER_SYMBOL | symbols,
        np.repeat(weights, np.diff(offsets) + 1),
        _NUM_STATES * _NUM_SYMBOLS,
    )
    counts[0] = 0
    return counts


def _get_lookalikes(code_points: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return two substitute letters per code point, with 0 where there is none.

    Non-Latin homoglyphs are only considered in segments that also contain Latin letters.
    """
    has_latin = reduce_segments(
        np.logical_or, (code_points >= ord("a")) & (code_points <= ord("z")), offsets
    )
    is_eligible = (code_points < 0x80) | np.repeat(has_latin, np.diff(offsets))
    return [
        table.take(code_points, mode="clip") * is_eligible
        for table in _SUBSTITUTION_TABLES
    ]


def _next_state(state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Return the model state after consuming a symbol. A word boundary resets the state."""
    return (state << _BITS_PER_SYMBOL | symbol) % _NUM_STATES * (symbol > 0)


def _find_segment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a segment.

    A segment is a word or a run of three or more single characters, and is decoded independently of the others.
    """
    is_whitespace = data <= ord(" ")
    is_start = np.append(~is_whitespace & np.roll(is_whitespace, 1), True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    is_text_start = np.zeros(len(starts), bool)
    is_text_start[np.searchsorted(starts, offsets)] = True

    lead_byte = data[starts[:-1]]
    sizes = np.diff(starts)
    char_width = 1 + (lead_byte >= 0xC0) + (lead_byte >= 0xE0)
    second, third = (
        data.take(starts[:-1] + char_width + shift, mode="clip") for shift in range(2)
    )
    # One wide gap separates two spaced-out words. Consecutive ones, as in "a  b  c" or "a. b. c", are letter spacing.
    gap = (sizes - char_width) * ~is_text_start[1:]
    is_wide_gap = (
        (gap > 1)
        & (gap <= 3)
        & ((second == ord(" ")) | (second == ord(".")))
        & (third == ord(" "))
    )
    is_spaced = ((gap == 1) & (second == ord(" "))) | (
        is_wide_gap & (np.roll(is_wide_gap, 1) | np.roll(is_wide_gap, -1))
    )
    is_single_char = (sizes == char_width) | (
        (sizes <= char_width + 3) & (second < ord("0")) & (second != ord("'"))
    )
    continues_run = np.roll(is_spaced, 1) & is_single_char
    is_start[
        starts[:-1][
            continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1))
        ]
    ] = False
    return is_start[:-1]


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        to_utf8_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    return code_points.copy(), lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def _from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    return from_utf8_buffers(
        data, np.append(np.flatnonzero(data >> 6 != 0b10), len(data))[offsets]
    )
