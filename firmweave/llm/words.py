"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from firmweave.llm.arrays import GOLDEN_GAMMA, mix64, text_bytes

WHITE_SPACE = b" \t\n\v\f\r"

# Words up to this length are hashed as two uint64s. Longer words are rare and hashed individually.
_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Attributes:
        data: Concatenated UTF-8 texts, each followed by one space.
        text_offsets: Byte offset of each text in ``data``.
        starts, ends: Start and end byte offsets of each word in ``data``.
        offsets: Per-text offsets into ``starts`` and ``ends``.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split on ASCII ``separators``, which must include a space. Null texts have no words."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        data, text_offsets = text_bytes(pc.binary_join_element_wise(texts, b"", b" "))
        word_mask = data.translate(bytes(byte not in separators for byte in range(256)))
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = self.data + bytes(_SHORT_WORD_BYTES)
        uint64_view = np.ndarray(len(self.data) + 8, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        tail = (
            uint64_view[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 8)]
        )
        hashes = mix64(mix64(head + lengths.view(np.uint64) * GOLDEN_GAMMA) ^ tail)
        long_word_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
        spans = zip(
            self.starts[long_word_indices].tolist(),
            self.ends[long_word_indices].tolist(),
        )
        digests = (
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans
        )
        hashes[long_word_indices] = np.fromiter(
            digests, np.uint64, len(long_word_indices)
        )
        return hashes


def shift_left(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift values left by ``offset`` positions, padding the end with zeros."""
    shifted = np.zeros_like(values)
    shifted[: max(len(values) - offset, 0)] = values[offset:]
    return shifted


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the n-gram of ``window_size`` words starting at each position."""
    ngram_hashes = hashes.copy()
    for offset in range(1, window_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes[:-offset] += hashes[offset:]
    return mix64(ngram_hashes)
