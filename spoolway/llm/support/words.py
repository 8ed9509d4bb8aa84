"""Vectorized word splitting and hashing for a batch of texts, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spoolway.operators.batches import lengths_to_bounds, mix64, concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words of a binary array of texts, split on ASCII whitespace and indexed across the whole batch.

    ``starts`` and ``ends`` are the word offsets in ``data``, and ``offsets`` are the text offsets.
    Text ``i`` spans the word indices ``text_bounds[i]:text_bounds[i + 1]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        parts = texts.fill_null(b"").to_pylist()
        self.data = b"\n".join([b"", *parts, b" " * 8])
        self.offsets = (
            lengths_to_bounds(np.array([len(part) + 1 for part in parts])) + 1
        )
        byte_values = np.frombuffer(self.data, np.uint8)
        is_whitespace = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_bounds = np.searchsorted(self.starts, self.offsets)

    def line_bounds(self) -> np.ndarray:
        """Return the index of the first word of each non-blank line, followed by the total word count."""
        newline_offsets = np.flatnonzero(np.frombuffer(self.data, np.uint8) == 10)
        return np.unique(np.searchsorted(self.starts, newline_offsets))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_bounds, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each ASCII-lowercased word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data.lower(), strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(long_words), num_extra_blocks)
        extra_blocks = (
            blocks[self.starts[word_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(
                extra_blocks + block_offsets.astype(np.uint64) * np.uint64(_HASH_BASE)
            ),
        )
        return mix64(hashes)


class Shingler:
    """Hashes word shingles (n-grams) of any length in constant time each, using polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        num_words = len(word_hashes)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(num_words, _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(
            np.full(num_words, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def shingles(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``length`` words."""
        num_shingles = max(len(self._sums) - length, 0)
        return mix64(
            (self._sums[length:] - self._sums[:num_shingles])
            * self._unshift[:num_shingles]
        )
