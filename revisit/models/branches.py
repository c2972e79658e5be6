"""Vectorized random forest inference using bitmaps with one bit per row.

The trees share roughly a thousand splits of the form ``feature <= threshold``. Each split is
evaluated once per batch as a bitmap, so a node can partition its rows 64 at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each level doubles the number of bitmaps, even if the trees are not complete.
MAX_DEPTH = 12

_BATCH_ROWS = 10_000


class SplitMasks:
    """Bitmaps of the rows that go right at each split, indexed by feature and then threshold."""

    def __init__(
        self, rows: np.ndarray, thresholds: Iterable[np.ndarray], depth: int
    ) -> None:
        self._n_rows = len(rows)
        columns = np.zeros((rows.shape[1], -(-len(rows) // 64) * 64), rows.dtype)
        columns[:, : len(rows)] = rows.T
        left = [
            np.packbits(column <= edges[:, None], axis=1)
            for column, edges in zip(columns, thresholds)
        ]
        self._right = ~np.concatenate(left).view(np.uint64)
        self._members = np.empty((2**depth, self._right.shape[1]), np.uint64)

    def places(self, splits_by_level: Iterable[np.ndarray]) -> np.ndarray:
        """Return each row's leaf position, given a tree's split ids by depth and position.

        The node at position ``p`` has left child ``2p`` and right child ``2p + 1``.
        """
        positions = np.zeros(self._n_rows, np.min_scalar_type(len(self._members) - 1))
        self._members[0], order = ~np.uint64(0), np.zeros(1, np.intp)
        for split_ids in splits_by_level:
            # A left child reuses its parent's bitmap, so ``order`` maps bitmaps to node positions.
            left = self._members[: len(order)]
            right = self._members[len(order) : 2 * len(order)]
            self._right.take(split_ids[order], axis=0, out=right, mode="wrap")
            right &= left
            left ^= right
            positions += positions
            positions += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=len(positions)
            )
            order = np.concatenate([2 * order, 2 * order + 1])
        return positions


@dataclass(frozen=True)
class CompiledForest:
    """A fitted forest in the array layout used by ``SplitMasks``.

    ``questions`` holds split ids by depth, tree and position. Leaves are replicated to all
    descendant positions, so ``shares`` holds the class probabilities at the deepest level.
    """

    limits: list[np.ndarray]
    questions: list[np.ndarray]
    shares: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, n_features: int) -> CompiledForest | None:
        """Compile ``saved_trees.extract_nodes`` output, or return None if a tree is too deep."""
        node_id, left, right, feature, threshold, *weights = (
            c.to_numpy() for c in nodes.columns
        )
        thresholds = []
        split_ids = np.zeros(len(nodes), np.int32)
        for index in range(n_features):
            edges, rank = np.unique(threshold[feature == index], return_inverse=True)
            split_ids[feature == index] = sum(map(len, thresholds)) + rank
            thresholds.append(edges)
        child_offsets = np.where(left < 0, 0, [left - node_id, right - node_id]).T
        frontier = np.flatnonzero(node_id == 0)[:, None]
        splits_by_level = []
        while child_offsets[frontier].any():
            if len(splits_by_level) == MAX_DEPTH:
                return None
            splits_by_level.append(split_ids[frontier])
            frontier = (frontier[..., None] + child_offsets[frontier]).reshape(
                len(frontier), -1
            )
        weights = np.column_stack(weights)[frontier]
        total = weights.sum(axis=-1, keepdims=True)
        return cls(thresholds, splits_by_level, weights / np.where(total > 0, total, 1))

    def probability(self, features: Column) -> Column:
        """Predict the probability of label 1 from a feature array column.

        Votes are summed in the same order as in Spark ML, so the results match exactly.
        """

        def predict_probability(feature_arrays: pa.Array) -> pa.Array:
            rows = feature_arrays.flatten().to_numpy().reshape(-1, len(self.limits))
            batches = np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS))
            votes = np.concatenate(list(map(self._votes, batches)))
            return pa.array(votes[:, 1] / votes.sum(axis=1))

        return F.arrow_udf(predict_probability, "double")(features)

    def _votes(self, rows: np.ndarray) -> np.ndarray:
        masks = SplitMasks(rows, self.limits, len(self.questions))
        votes = np.zeros((len(rows), 2))
        for tree_id, leaf_probabilities in enumerate(self.shares):
            positions = masks.places(level[tree_id] for level in self.questions)
            votes += leaf_probabilities.take(positions, axis=0, mode="wrap")
        return votes
