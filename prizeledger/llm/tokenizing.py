"""Encode batches of texts as token ids using a published vocabulary file."""

import base64
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from prizeledger.llm.batches import cut, lengths_to_offsets, to_utf8_buffers

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern and end-of-text token published with the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_END_OF_TEXT = "<|endoftext|>"

# Size limit of the per-task cache that maps words to token ids.
_CACHE_BYTES = 16 << 20

# Separates words that are encoded in a single call. No word can contain it, because words are split at its space.
_WORD_SEPARATOR = "<| |>"

# The lookahead leaves the last space of a run to the next word. Its stack depth grows with the length of the run,
# so the same split is applied beforehand. Python's whitespace class has four more characters than the pattern's.
_WHITESPACE_LOOKAHEAD_PATTERN = r"\s+(?!\S)|"
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_BEFORE_LAST_SPACE_PATTERN = re.compile(
    rf"(?<={_WHITESPACE_PATTERN})(?={_WHITESPACE_PATTERN}(?!{_WHITESPACE_PATTERN}|{re.escape(_WORD_SEPARATOR)}))"
)


@dataclass(frozen=True)
class Tokenizer:
    """A batch tokenizer. ``encode`` returns the concatenated token ids and the offsets that delimit each text."""

    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    end_id: int
    size: int

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def default_vocabulary_path() -> str:
    """Return the path of the default byte-level vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to the folder with {DEFAULT_VOCABULARY}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def tokenizer_factory(path: str) -> Callable[[], Tokenizer]:
    """Read a ``.tiktoken``, ``.json`` or ``.model`` file and return a tokenizer factory.

    The factory captures the file content, so it can be sent to executors. Special token strings that appear in a text
    are encoded as ordinary text.
    """
    loaders = {
        ".tiktoken": _load_tiktoken,
        ".json": _load_huggingface,
        ".model": _load_sentencepiece,
    }
    if Path(path).suffix not in loaders:
        raise ValueError(f"A vocabulary file must end in one of {sorted(loaders)}.")
    load = loaders[Path(path).suffix]
    content = Path(path).read_bytes()
    return lambda: load(content)


def _load_tiktoken(content: bytes) -> Tokenizer:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    end_id = max(ranks.values()) + 1
    pattern = SPLIT_PATTERN.replace(_WHITESPACE_LOOKAHEAD_PATTERN, "")
    model = tiktoken.Encoding(
        "",
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens={_WORD_SEPARATOR: end_id},
    )
    return Tokenizer(_WordEncoder(model).encode, end_id, end_id + 1)


class _WordEncoder:
    """Splits texts at guaranteed pre-tokenization boundaries and caches the BPE encoding of each distinct word."""

    def __init__(self, model: tiktoken.Encoding):
        self._model = model
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        data, offsets = to_utf8_buffers(texts)
        words = cut(data, offsets, _find_word_starts(data, offsets))
        cache_indices = (
            pc.index_in(words.vocabulary, self._words).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._words) + np.arange(is_cache_miss.sum())
        self._learn(words.vocabulary.filter(is_cache_miss))
        encoded = self._ids.take(cache_indices[words.ids])
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[words.offsets]

    def _learn(self, words: pa.Array) -> None:
        joined = _WORD_SEPARATOR.join(["", *words.to_numpy(zero_copy_only=False), ""])
        parts = _BEFORE_LAST_SPACE_PATTERN.split(joined)
        ids = np.concatenate(
            [self._model.encode_to_numpy(part, allowed_special="all") for part in parts]
        )
        separators = np.flatnonzero(
            ids == self._model.encode_single_token(_WORD_SEPARATOR)
        )
        id_lists = pa.LargeListArray.from_arrays(
            separators - np.arange(len(separators)), np.delete(ids, separators)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, id_lists])


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where the pre-tokenization pattern is guaranteed to split.

    It splits before whitespace adjacent to a visible ASCII character, and between a letter and a visible non-letter.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    continues_text = np.append(is_visible, False)
    continues_text[offsets] = False
    is_space = (data == ord(" ")) | (data == ord("\n"))
    return (is_space & (np.roll(is_visible, 1) | continues_text[1:])) | (
        is_visible & ~is_letter & np.roll(is_letter, 1)
    )


def _load_huggingface(content: bytes) -> Tokenizer:
    model = tokenizers.Tokenizer.from_buffer(content)
    model.encode_special_tokens = True

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(
            [
                model.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )

    return Tokenizer(encode, model.token_to_id(_END_OF_TEXT), model.get_vocab_size())


def _load_sentencepiece(content: bytes) -> Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(model.encode(texts.to_pylist(), num_threads=1))

    return Tokenizer(encode, model.eos_id(), model.vocab_size())


def _flatten_token_ids(
    encoded: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64)
    )
