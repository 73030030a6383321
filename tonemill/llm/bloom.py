"""A blocked Bloom filter over 64-bit hashes, where each hash sets bits in a single 64-bit word."""

from __future__ import annotations

import math

import numpy as np

from tonemill.llm.words import mix64

# This many hashes per word gives a false positive rate of about 0.5%.
HASHES_PER_WORD = 4
_BITS_PER_HASH = 6


class BloomFilter:
    """A probabilistic set of hashes with no false negatives, even when over capacity."""

    def __init__(self, n_words: int):
        self.words = np.zeros(n_words, np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        """Add the hashes to the filter."""
        np.bitwise_or.at(self.words, *cells(hashes, len(self.words)))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for hashes that are definitely not in the filter."""
        word_indices, bitmasks = cells(hashes, len(self.words))
        return self.words[word_indices] & bitmasks == bitmasks


def required_filter_words(n_hashes: float) -> int:
    """Return the number of 64-bit words a filter needs to hold ``n_hashes`` hashes."""
    return max(1, math.ceil(n_hashes / HASHES_PER_WORD))


def cells(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each hash, a sparse representation of the filter."""
    mixed_hashes = mix64(hashes)
    bitmasks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_HASH):
        bitmasks |= np.uint64(1) << ((mixed_hashes >> (6 * i)) & 63)
    return (hashes % n_words).astype(np.int64), bitmasks
