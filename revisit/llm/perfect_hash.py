"""Minimal perfect hash function for 64-bit keys, based on BBHash (Limasset et al., 2017).

Each level is a bitmap with two bits per key. A key that hashes to a position without a collision
sets that bit; colliding keys move to the next level. A key's slot is the rank of its bit (the
number of set bits before it). This uses about 3.3 bits per key, and lookups average 1.6 levels.
"""

from __future__ import annotations

import numpy as np

from revisit.llm.arrays import offsets, splitmix64

_LEVEL_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    """Maps each of the n keys it was built from to a unique slot in ``range(n)``."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray) -> None:
        self.level_words = level_words
        self.words = words
        self._level_starts = offsets(level_words)
        self._set_before = offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        keys = np.unique(keys)
        levels = []
        while len(keys):
            n_words = -(-len(keys) // 32)
            positions = _bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        level_words = np.array([len(level) for level in levels], np.int64)
        return cls(level_words, np.concatenate([np.empty(0, np.uint64), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_words in enumerate(self.level_words):
            if not len(pending):
                break
            positions = _bit_positions(keys[pending], level, n_words)
            word_idx = self._level_starts[level] + positions // 64
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            hit = self.words[word_idx] & bit_mask != 0
            rank_in_word = np.bitwise_count(
                self.words[word_idx] & (bit_mask - np.uint64(1))
            )
            slots[pending[hit]] = (self._set_before[word_idx] + rank_in_word)[hit]
            pending = pending[~hit]
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = splitmix64(keys + np.uint64((level + 1) * _LEVEL_STEP % 2**64))
    return (hashes % np.uint64(64 * n_words)).astype(np.int64)
