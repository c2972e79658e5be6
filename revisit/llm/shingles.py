"""Represent texts as word shingles: exact sets, hashed sets and MinHash LSH half-keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from revisit.llm.arrays import groups, splitmix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 4096

Count = int | np.ndarray | Column


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles of the ASCII-lowercased text.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, deduplicated 64-bit hashes of the shingles in ``shingle_set``."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return word_hashes
    width = min(width, len(words))
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for start in range(width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[start : start + len(hashes)]
    hashes = np.sort(splitmix64(hashes))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def count_overlaps(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of each (left, right) pair of hash sets as a matrix product."""
    sets = [*left, *right]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    is_left = set_ids < len(left)
    is_shared = (
        np.bincount(shingle_ids, is_left) * np.bincount(shingle_ids, ~is_left) > 0
    )
    shared_mask = is_shared[shingle_ids]
    set_ids = set_ids[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for _, indices in groups(columns // _SHINGLE_BATCH_SIZE):
        batch_columns = columns[indices] % _SHINGLE_BATCH_SIZE
        incidence = np.zeros((len(sets), batch_columns.max() + 1), np.float32)
        incidence[set_ids[indices], batch_columns] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError("width must be positive and threshold must lie in (0, 1]")

    def reached(self, overlap: Count, left_size: Count, right_size: Count) -> Count:
        """Check whether two sets with this overlap meet the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            overlap * ratio.denominator
            >= (left_size + right_size - overlap) * ratio.numerator
        )

    def holds(self, left_text: bytes, right_text: bytes) -> bool:
        """Check whether two texts meet the threshold, using exact shingles rather than hashes."""
        left = shingle_set(left_text, self.width)
        right = shingle_set(right_text, self.width)
        return self.reached(len(left & right), len(left), len(right))


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme with ``halves`` half-keys of ``rows`` minhashes each.

    Each pair of half-keys forms the key of one hash table. The defaults build 231 tables with
    six-minhash keys from 66 minhashes; independent tables would need 1,386 (Andoni and Indyk, 2006).
    """

    halves: int = 22
    rows: int = 3
    seed: int = 0

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity shares no LSH bucket."""
        match_prob = similarity**self.rows
        return (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )

    def permutations(self) -> np.ndarray:
        """Generate one random odd multiplier per minhash."""
        rng = np.random.default_rng(self.seed)
        return rng.integers(0, 2**64, self.halves * self.rows, np.uint64) | np.uint64(1)

    def half_keys(self, hashes: np.ndarray, permutations: np.ndarray) -> np.ndarray:
        """Return the half-keys of a hash set, or an empty array for an empty set.

        Each half uses its own permutations, so different halves do not collide in practice.
        """
        if not len(hashes):
            return np.empty(0, np.int64)
        batch_minima = [
            np.multiply.outer(
                permutations, hashes[start : start + _SHINGLE_BATCH_SIZE]
            ).min(axis=1)
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        ]
        minhashes = splitmix64(np.min(batch_minima, axis=0))
        return minhashes.reshape(self.halves, self.rows).sum(axis=1).view(np.int64)
