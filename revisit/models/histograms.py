"""Train a random forest on a large dataset, with one pass per depth level across all trees.

The algorithm matches Spark's estimator: Poisson bootstrap counts, up to 32 bins per feature,
sqrt(n_features) candidate features per node, and splits by Gini impurity. However, each row is
stored as one byte per feature plus a hash. Bootstrap counts are derived from the hash and node
assignments from the existing splits, so no state is stored per row and tree. Histograms hold
integer counts, so their sums do not depend on partitioning.

Integer counts also make histogram subtraction exact. Only the smaller of two siblings is
aggregated; the other is derived by subtracting it from the parent. Likewise, a feature's most
frequent bin is derived by subtracting the other bins from the node's total weight.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.functions.hashing import hash_to_unit_interval
from revisit.models.branches import SplitMasks
from revisit.sources import scratch

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_BINS = 32

# As in Spark's estimator, bin edges come from a sample of this size. Histograms use all rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_BLOCK_ROWS = 120_000
_TASK_ROWS = 2_000_000

# Inverse CDF lookup table that maps a uniform 16-bit value to a Poisson(1) count.
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class TreeLevel:
    """Nodes at one depth, by tree and position. Node ``p`` has children ``2p`` and ``2p + 1``.

    Rows go left if their bin for ``feature`` is at most ``cut``. ``sides`` holds the class weights
    of the left and right children. A node with zero ``gain`` is a leaf or is unreachable.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


def compute_bin_edges(rows: DataFrame, n_rows: int) -> list[np.ndarray]:
    """Compute approximate quantile bin edges for each feature from a sample of ``rows``."""
    sample_df = rows.filter(
        hash_to_unit_interval(F.col("hash")) < _BIN_EDGE_SAMPLE_ROWS / n_rows
    ).select("features")
    return list(
        map(
            _select_bin_edges,
            _to_matrix(sample_df.toArrow()["features"].combine_chunks()).T,
        )
    )


def grow_forest(
    rows: DataFrame,
    n_rows: int,
    bin_edges: list[np.ndarray],
    trees: int,
    depth: int,
    seed: int,
) -> list[TreeLevel]:
    """Train a forest on ``rows`` (hash, label, features) and return its levels, roots first."""
    rng = np.random.default_rng(seed % 2**64)
    multipliers = rng.integers(0, 2**64, trees, np.uint64) | np.uint64(1)
    n_candidates = math.ceil(math.sqrt(len(bin_edges)))
    blocks = _blocks(rows, n_rows, bin_edges).persist(StorageLevel.DISK_ONLY)
    levels = []
    active_mask = np.ones((trees, 1), bool)
    parents = None
    try:
        with scratch.scope(rows.sparkSession):
            while len(levels) < depth and active_mask.any():
                candidates = rng.random((*active_mask.shape, len(bin_edges))).argsort()[
                    ..., :n_candidates
                ]
                build_mask = (
                    active_mask & _is_smaller_sibling(levels[-1])
                    if levels
                    else active_mask
                )
                parts = _build_histograms(
                    blocks, levels, build_mask, multipliers, len(bin_edges)
                )
                if levels:
                    parts = parts.unionByName(parents)
                level, parents = _build_next_level(
                    parts, np.sort(candidates), build_mask, len(bin_edges)
                )
                levels.append(level)
                active_mask = np.repeat(level.gain > 0, 2, axis=1)
    finally:
        blocks.unpersist()
    return levels


def gini(weights: np.ndarray) -> np.ndarray:
    """Compute Gini impurity from the two class weights on the last axis."""
    return (
        2 * weights[..., 0] * weights[..., 1] / np.maximum(weights.sum(axis=-1), 1) ** 2
    )


def _select_bin_edges(values: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < NUM_BINS:
        return midpoints
    edge_indices = []
    cumulative_counts = np.cumsum(counts).tolist()
    for index in range(len(midpoints)):
        target = (len(edge_indices) + 1) * len(values) / NUM_BINS
        if abs(cumulative_counts[index] - target) < abs(
            cumulative_counts[index + 1] - target
        ):
            edge_indices.append(index)
    return midpoints[edge_indices]


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _blocks(rows: DataFrame, n_rows: int, bin_edges: list[np.ndarray]) -> DataFrame:
    """Bin the rows, pack them into blocks and repartition evenly to bound the rows per task."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.array(
                list(map(np.searchsorted, bin_edges, _to_matrix(batch["features"]).T)),
                "u1",
            )
            yield pa.record_batch(
                {
                    "hashes": [batch["hash"].to_numpy().tobytes()],
                    "labels": [batch["label"].to_numpy().astype(np.uint8).tobytes()],
                    "bins": [bins.T.tobytes()],
                }
            )

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    packed_df = rows.mapInArrow(
        pack_batches, "hashes binary, labels binary, bins binary"
    )
    return packed_df.repartition(math.ceil(n_rows / _TASK_ROWS / n_cores) * n_cores)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (hashes, labels, bins) in chunks large enough to amortise per-histogram overhead."""

    def concat_blocks(blocks: list[dict]) -> tuple[np.ndarray, ...]:
        hashes, labels, bins = (
            np.frombuffer(b"".join(block[name] for block in blocks), np.uint8)
            for name in blocks[0]
        )
        return hashes.view(np.uint64), labels, bins.reshape(len(labels), -1)

    buffered_blocks = []
    for batch in batches:
        for index in range(len(batch)):
            buffered_blocks += batch.slice(index, 1).to_pylist()
            if sum(len(block["labels"]) for block in buffered_blocks) >= _BLOCK_ROWS:
                yield concat_blocks(buffered_blocks)
                buffered_blocks = []
    if buffered_blocks:
        yield concat_blocks(buffered_blocks)


def _is_smaller_sibling(above: TreeLevel) -> np.ndarray:
    """Return a (tree, position) mask of each node's lower-weight child. Ties go to the left."""
    smaller_side = above.sides.sum(axis=-1).argmin(axis=-1, keepdims=True)
    return (smaller_side == np.arange(2)).reshape(len(smaller_side), -1)


def _build_histograms(
    blocks: DataFrame,
    levels: list[TreeLevel],
    build_mask: np.ndarray,
    multipliers: np.ndarray,
    n_features: int,
) -> DataFrame:
    """Build partial histograms for the nodes in ``build_mask``, one row per partition and tree.

    ``weights`` is a compressed array indexed by parent, feature, label and bin.
    """
    split_ids = [
        level.feature.astype(np.int32) * NUM_BINS + level.cut for level in levels
    ]
    n_trees, n_nodes = build_mask.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(
            (n_trees, -(-n_nodes // 2), n_features, 2, NUM_BINS), np.uint32
        )
        skipped_bins = None
        for hashes, labels, bins in _unpack_batches(batches):
            if skipped_bins is None:
                # Skip no bins of the first feature, since it provides each node's total weight.
                skipped_bins = np.array(
                    [
                        NUM_BINS,
                        *(np.bincount(column).argmax() for column in bins.T[1:]),
                    ],
                    "u1",
                )
            block = _Block.of(hashes, labels, bins, skipped_bins)
            if split_ids:
                block.add_to_nodes(totals, multipliers, split_ids, build_mask)
            else:
                block.add_to_roots(totals, multipliers)
        for tree, total in enumerate(totals):
            if skipped_bins is not None:
                sums = total.sum(axis=-1, dtype=np.uint32).swapaxes(0, 1)
                total[:, np.arange(1, n_features), :, skipped_bins[1:]] = (
                    sums[0] - sums[1:]
                )
            yield pa.record_batch(
                {"tree": [tree], "above": [False], "weights": [_compress(total)]}
            )

    return blocks.mapInArrow(
        aggregate_partition, "tree long, above boolean, weights binary"
    )


def _build_next_level(
    parts: DataFrame, candidates: np.ndarray, build_mask: np.ndarray, n_features: int
) -> tuple[TreeLevel, DataFrame]:
    """Merge partial histograms and select the best splits, processing each tree in a single task.

    ``parts`` holds the output of ``_build_histograms`` and, below the roots, the parent histograms.
    Return the new level and all its histograms, flagged ``above`` for use as the next parents.
    """
    candidates = candidates.astype(np.min_scalar_type(candidates.max()))
    n_trees, n_nodes, _ = candidates.shape
    positions = np.arange(n_nodes)
    shape = (-(-n_nodes // 2), n_features, 2, NUM_BINS)

    def select_splits(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        smaller_hist = np.zeros(shape, np.int64)
        parent_hist = 0
        for part in group.to_pylist():
            if part["above"]:
                parent_hist = _decompress(part["weights"], shape, np.int64)
            else:
                smaller_hist += _decompress(part["weights"], shape, np.uint32)
        weights = np.zeros((n_nodes, *shape[1:]), np.int64)
        smaller_nodes = positions[build_mask[tree]]
        weights[smaller_nodes] = smaller_hist[smaller_nodes // 2]
        if n_nodes > 1:
            weights[smaller_nodes ^ 1] = (parent_hist - smaller_hist)[
                smaller_nodes // 2
            ]
        best_splits = _find_best_splits(
            weights[positions, candidates[tree].T].astype(float)
        )
        return pa.table(
            {
                "tree": [tree],
                "best": [best_splits.tobytes()],
                "weights": [_compress(weights)],
            }
        )

    splits_df = parts.groupBy("tree").applyInArrow(
        select_splits, "tree long, best binary, weights binary"
    )
    staged_df = scratch.stage(splits_df)
    split_rows = sorted(staged_df.select("tree", "best").collect())
    best_splits = np.array(
        [np.frombuffer(row.best).reshape(n_nodes, -1) for row in split_rows]
    )
    candidate_index, cut = np.divmod(best_splits[..., :1].astype(np.intp), NUM_BINS)
    level = TreeLevel(
        feature=np.take_along_axis(candidates, candidate_index, axis=-1)[..., 0],
        cut=cut[..., 0].astype(np.uint8),
        gain=best_splits[..., 1],
        sides=best_splits[..., 2:].reshape(n_trees, n_nodes, 2, 2),
    )
    return level, staged_df.select("tree", F.lit(True).alias("above"), "weights")


def _compress(weights: np.ndarray) -> bytes:
    return pa.compress(weights.tobytes(), "zstd", asbytes=True)


def _decompress(data: bytes, shape: tuple[int, ...], kind: type) -> np.ndarray:
    size = math.prod(shape) * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, size, "zstd"), kind).reshape(shape)


def _bootstrap(hashes: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Derive each row's Poisson bootstrap count from its hash and the tree's odd multiplier."""
    return _POISSON.take((hashes * multiplier >> np.uint64(48)).view(np.int64))


@dataclass(frozen=True)
class _Block:
    """A block of binned rows.

    ``cells`` holds the flat histogram index for each row and feature. ``kept`` marks the entries
    that are counted directly rather than derived by subtraction.
    """

    hashes: np.ndarray
    bins: np.ndarray
    cells: np.ndarray
    kept: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        labels: np.ndarray,
        bins: np.ndarray,
        skipped_bins: np.ndarray,
    ) -> Self:
        # Copying is much faster when adjacent rows have the same number of non-skipped cells.
        order = (
            (bins != skipped_bins).sum(axis=1, dtype=np.uint16).argsort(kind="stable")
        )
        hashes, labels, bins = (
            values.take(order, axis=0) for values in (hashes, labels, bins)
        )
        feature_indices = np.arange(
            len(skipped_bins),
            dtype=np.min_scalar_type(len(skipped_bins) * 2 * NUM_BINS),
        )
        return cls(
            hashes,
            bins,
            (2 * feature_indices + labels[:, None]) * NUM_BINS + bins,
            bins != skipped_bins,
        )

    def add_to_roots(self, totals: np.ndarray, multipliers: np.ndarray) -> None:
        """Update the root histograms of all trees at once, since the roots share the same rows."""
        counts = np.array(
            [_bootstrap(self.hashes, multiplier) for multiplier in multipliers]
        ).T.copy()
        cell_totals = totals.reshape(len(totals), -1).T
        for cells, mask in zip(self.cells.T.copy(), self.kept.T):
            rows = np.flatnonzero(mask)
            rows = rows[cells[rows].argsort(kind="stable")]
            unique_cells, starts = np.unique(cells[rows], return_index=True)
            for cell, cell_rows in zip(unique_cells, np.split(rows, starts[1:])):
                cell_totals[cell] += counts.take(cell_rows, axis=0).sum(
                    axis=0, dtype=np.uint32
                )

    def add_to_nodes(
        self,
        totals: np.ndarray,
        multipliers: np.ndarray,
        split_ids: list[np.ndarray],
        build_mask: np.ndarray,
    ) -> None:
        """Route rows by ``split_ids`` and update ``build_mask`` nodes' totals by tree and parent."""
        thresholds = [np.arange(NUM_BINS, dtype=np.uint8)] * self.bins.shape[1]
        split_masks = SplitMasks(self.bins, thresholds, len(split_ids))
        cells = self._kept_cells()
        for tree, total in enumerate(totals):
            positions = split_masks.places(level[tree] for level in split_ids)
            rows = np.flatnonzero(build_mask[tree].take(positions, mode="wrap"))
            rows = rows.repeat(
                _bootstrap(self.hashes.take(rows, mode="wrap"), multipliers[tree])
            )
            _accumulate_histograms(
                total, cells, rows, positions.take(rows, mode="wrap") // 2
            )

    def _kept_cells(self) -> pa.Array:
        """Pack the non-skipped cell indices into one binary value per row."""
        offsets = np.append(0, self.kept.sum(axis=1).cumsum()) * self.cells.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.cells.compress(self.kept.ravel())),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.cells), buffers)


def _accumulate_histograms(
    total: np.ndarray, cells: pa.Array, rows: np.ndarray, parents: np.ndarray
) -> None:
    """Increment each row's cells in the histogram stored at its parent node's index."""
    rows_by_parent = rows.take(parents.argsort(kind="stable"), mode="wrap")
    _, offsets, data = pc.take(cells, rows_by_parent, boundscheck=False).buffers()
    ordered_cells = np.frombuffer(data, np.min_scalar_type(total[0].size))
    offsets = (
        np.frombuffer(offsets, np.int64)[np.bincount(parents).cumsum()]
        // ordered_cells.itemsize
    )
    for histogram, (start, end) in zip(
        total.reshape(len(total), -1), pairwise([0, *offsets])
    ):
        if start < end:
            histogram += np.bincount(
                ordered_cells[start:end], None, len(histogram)
            ).astype(np.uint32)


def _find_best_splits(weights: np.ndarray) -> np.ndarray:
    """Return each node's best split: flat (candidate, cut) index, gain and child class weights."""
    nodes = np.arange(weights.shape[1])
    left = weights.cumsum(axis=-1).transpose(1, 0, 3, 2).reshape(len(nodes), -1, 2)
    right = left[:, -1:] - left
    n_left = left.sum(axis=-1)
    n_right = right.sum(axis=-1)
    # Gini impurity decrease, in a form that is exactly 0 for an uninformative split.
    contrast = left[..., 1] * n_right - right[..., 1] * n_left
    gains = 2 * contrast**2 / np.maximum(n_left * n_right * (n_left + n_right) ** 2, 1)
    best = gains.argmax(axis=1)
    return np.column_stack(
        [best, gains[nodes, best], left[nodes, best], right[nodes, best]]
    )
