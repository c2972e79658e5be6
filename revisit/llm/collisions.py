"""Query-aware LSH by collision counting on one-dimensional projections (Huang et al., 2015).

Under a Gaussian projection, the difference between two unit vectors is normally distributed with a
standard deviation equal to their distance. Similar vectors therefore collide (fall within a window
centered on each other) on most projections, and dissimilar ones on few. The binomial distribution
gives the collision threshold that achieves a target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Window half-width, as a multiple of the distance between a pair at the similarity threshold. Such
# pairs collide on 88% of the projections, which separates them well from unrelated pairs.
_WINDOW = 1.56


@dataclass(frozen=True)
class CosineLSH:
    """Locality-sensitive hashing for pairs with a cosine similarity of at least ``threshold``.

    ``cuttings`` is the number of hash tables. Each one divides the space into regions (LSH buckets)
    by the signs of ``depth`` projections. Within a region, a pair becomes a candidate for
    verification if it collides on at least ``least_collisions`` of the ``projections``.
    """

    threshold: float
    projections: int
    half_width: float
    least_collisions: int
    depth: int
    cuttings: int
    seed: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, projections: int, depth: int, seed: int
    ) -> CosineLSH:
        """Choose parameters that find a pair at ``threshold`` with probability ``recall``.

        More similar pairs are found with higher probability.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie in (0, 1)")
        p_miss = (1 - recall) / 2
        p_collision = math.erf(_WINDOW / math.sqrt(2))
        binomial_pmf = (
            math.comb(projections, k)
            * p_collision**k
            * (1 - p_collision) ** (projections - k)
            for k in range(projections + 1)
        )
        min_collisions = sum(cdf <= p_miss for cdf in accumulate(binomial_pmf))
        p_same_region = (1 - math.acos(threshold) / math.pi) ** depth
        n_tables = math.ceil(math.log(p_miss) / math.log(1 - p_same_region))
        half_width = _WINDOW * math.sqrt(2 - 2 * threshold)
        return cls(
            threshold, projections, half_width, min_collisions, depth, n_tables, seed
        )

    def regions(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's region in each hash table.

        Vectors of different dimensions never share a region.
        """
        signs = vectors @ self._directions(0, vectors, self.cuttings * self.depth) > 0
        hash_codes = signs.reshape(len(vectors), self.cuttings, -1) @ (
            1 << np.arange(self.depth)
        )
        return hash_codes | vectors.shape[1] << self.depth

    def colliding(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a mask of the (query, target) pairs that meet the collision threshold."""
        directions = self._directions(1, queries, self.projections)
        query_proj, target_proj = (
            (_l2_normalize(vectors) @ directions).T for vectors in (queries, targets)
        )
        rank_dtype = np.min_scalar_type(2 * len(targets))
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.projections)
        )
        for centers, values in zip(query_proj, target_proj):
            order = np.argsort(values)
            ranks = np.empty(len(order), rank_dtype)
            ranks[order] = np.arange(len(order))
            start = np.searchsorted(values[order], centers - self.half_width).astype(
                rank_dtype
            )
            end = np.searchsorted(
                values[order], centers + self.half_width, "right"
            ).astype(rank_dtype)
            # The dtype is unsigned, so ranks before the window wrap around and fail the check.
            counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts >= self.least_collisions

    def verified(
        self, queries: np.ndarray, targets: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate pairs whose cosine similarity meets the threshold."""
        rows = np.flatnonzero(candidate_mask.any(axis=1))
        columns = np.flatnonzero(candidate_mask.any(axis=0))
        left, right = queries[rows], targets[columns]
        similarities = (
            left
            @ right.T
            / np.sqrt(np.outer(_squared_norms(left), _squared_norms(right)))
        )
        match_mask = candidate_mask.copy()
        match_mask[np.ix_(rows, columns)] &= similarities >= self.threshold
        return match_mask

    def _directions(
        self, stream_id: int, vectors: np.ndarray, count: int
    ) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).normal(
            size=(vectors.shape[1], count)
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(_squared_norms(vectors))[:, None]
