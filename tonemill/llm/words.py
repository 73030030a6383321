"""Vectorized word splitting and hashing for text batches. Words are split on ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tonemill.llm.batches import flatten_binary_array, ranges

# In Spark's regular expressions, whitespace is exactly the space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"
# Matches any whitespace run except a single space, which avoids most replacements.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"
SPACE_BYTE = ord(" ")

# The multiplier must be odd so that its powers are invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class WordBatch:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    ``data`` holds each word followed by one space, and word i begins at ``starts[i]``. Text t has
    ``counts[t]`` words, starting at word index ``firsts[t]``. The last elements of ``starts`` and
    ``firsts`` are the total byte and word counts. ``source_ends[i]`` is the end offset of word i in
    the concatenated original texts.
    """

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        data, text_offsets = flatten_binary_array(texts)
        data = np.insert(data, text_offsets[1:], SPACE_BYTE)
        data[between(data, "\t", "\r")] = SPACE_BYTE
        if lower_case:
            data[between(data, "A", "Z")] += ord("a") - ord("A")
        in_word = data != SPACE_BYTE
        is_word_end = ~in_word & np.roll(in_word, 1)
        word_ends = np.flatnonzero(is_word_end)
        self.firsts = np.searchsorted(
            word_ends, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.firsts)
        self.source_ends = word_ends - np.repeat(np.arange(len(texts)), self.counts)
        self.data = data[in_word | is_word_end]
        self.starts = np.concatenate([[0], np.flatnonzero(self.data == SPACE_BYTE) + 1])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-gram within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), ranges(
            self.firsts[:-1], counts
        )

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Iterate over the given spans of one or more words, joined by single spaces."""
        data = self.data.tobytes()
        starts = self.starts[start_indices]
        stops = self.starts[start_indices + lengths] - 1
        return (data[start:stop] for start, stop in zip(starts.data, stops.data))

    def rolling_hashes(self, length: int) -> np.ndarray:
        """Return a polynomial hash of each word ``length``-gram, including those spanning texts."""
        word_hashes = fast_hash_ranges(
            self.data, self.starts[:-1], np.diff(self.starts) - 1
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(word_hashes * _powers(_HASH_BASE, len(self)), out=prefix_sums[1:])
        window_sums = prefix_sums[length:] - prefix_sums[:-length]
        return mix64(
            window_sums * _powers(pow(_HASH_BASE, -1, 1 << 64), len(window_sums))
        )


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between ``low`` and ``high``, inclusive."""
    return (data >= ord(low)) & (data <= ord(high))


def fast_hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range using only its length and its first and last eight bytes.

    Intended for features and filters, where collisions only reduce precision.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefixes = uint64_view[starts] << excess_bits
    suffixes = uint64_view[starts + np.maximum(lengths - 8, 0)] << excess_bits
    return mix64(mix64(prefixes + lengths.astype(np.uint64)) ^ suffixes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer in which every input bit affects all output bits."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    values = (values ^ (values >> 29)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
