"""Tokenize each distinct word once per task instead of at every occurrence.

Subword tokens never cross certain boundaries, such as the start of a word. Texts are split at those
boundaries, only cache misses are sent to the tokenizer, and token ids are assembled by lookup.
The result is identical to tokenizing the whole text, at a fraction of the cost.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from firmweave.llm import arrays

# Large enough to amortize the per-batch cost of the cache lookup.
BATCH_BYTES = 6 << 20

ANY_BYTE = bytes(range(256))
# This byte never occurs in UTF-8, so it is a safe placeholder for non-ASCII whitespace bytes.
_WIDE_SPACE = b"\xff"

_MAX_WORDS = 1_500_000
_MAX_BYTES = 24 << 20
# Tokenizer output takes hundreds of bytes per word, so encode in chunks to limit memory use.
_CALL_BYTES = 256 << 10


class SplitRules:
    """Rules for splitting text. Each ``(left, right)`` pair of byte sets defines a boundary.

    Text is split wherever a ``left`` byte is followed by a ``right`` byte, but never after a
    character in ``spaces``, so consecutive whitespace stays attached to the next word.
    """

    def __init__(self, *rules: tuple[bytes, bytes], spaces: str = "") -> None:
        self._by_byte_pair = np.zeros((256, 256), bool)
        for left_bytes, right_bytes in rules:
            self._by_byte_pair[np.ix_(list(right_bytes), list(left_bytes))] = True
        self._by_byte_pair[:, list(spaces.encode("ascii", "ignore") + _WIDE_SPACE)] = (
            False
        )
        self._wide_spaces = [space.encode() for space in spaces if not space.isascii()]

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return a flat word array with per-text offsets into it."""
        data, text_offsets = arrays.text_bytes(texts)
        padded = b"\0" + data + b"\0"
        for space in self._wide_spaces:
            if space[:1] in padded:
                padded = padded.replace(space, _WIDE_SPACE * len(space))
        is_boundary = self._by_byte_pair.ravel()[
            np.ndarray(len(data) + 1, "<u2", padded, strides=1)
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).view(pa.string())
        return words, np.searchsorted(boundaries, text_offsets)


def set_tokenizer_threads(threads: int) -> None:
    """Set the number of threads ``tokenizers`` uses for batch encoding in this process."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    if threads > 1:
        os.environ["RAYON_NUM_THREADS"] = str(threads)


def encode_plain(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Return the token ids of each text without adding special tokens."""
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class WordCache:
    """A bounded cache that maps each word to the row ``encode`` returns for it."""

    def __init__(
        self, encode: Callable[[list[str]], pa.RecordBatch], split_rules: SplitRules
    ) -> None:
        self._encode = encode
        self._cuts = split_rules
        self._words = pa.array([], pa.string())
        self._rows = encode([])

    def look_up(self, texts: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return one encoded row per word, with per-text offsets into those rows."""
        words, offsets = self._cuts.words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        word_rows = self._rows.take(cache_indices).take(dict_encoded.indices)
        # Evict the newer half. Words are cached in first-seen order, so frequent ones are retained.
        while len(self._words) > _MAX_WORDS or self._words.nbytes > _MAX_BYTES:
            half = len(self._words) // 2
            self._words, self._rows = self._words[:half], self._rows[:half]
        return word_rows, offsets

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array."""
        word_rows, offsets = self.look_up(texts)
        ids, word_offsets = arrays.to_ragged(word_rows["ids"])
        return ids, word_offsets[offsets]

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and insert any cache misses, then return the cache index of each word."""
        batch_indices = arrays.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        chunks = arrays.split_text_batches(
            [pa.record_batch({"text": misses})], _CALL_BYTES
        )
        encoded = [self._encode(chunk["text"].to_pylist()) for chunk in chunks]
        self._words = pa.concat_arrays([self._words, misses])
        self._rows = pa.concat_batches([self._rows, *encoded])
        return cache_indices
