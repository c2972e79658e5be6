"""Cluster near-duplicate embeddings by counting LSH collisions on sorted projections.

A collision window covers a fixed fraction of all vectors, so counting over the whole table would be
quadratic. Instead, each of several hash tables partitions the space into regions (LSH buckets) of a
few hundred vectors, and collisions are counted within each region. ``collisions.CosineLSH``
calibrates both steps to a target recall. Identical vectors are deduplicated first, and oversized
regions are split into tiles across tasks. Each tile returns per-vector link counts and a spanning
forest rather than every matching pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.llm.arrays import groups, list_array
from revisit.llm.collisions import CosineLSH
from revisit.llm.components import ConnectedComponents
from revisit.llm.staging import materialized
from revisit.operators.lookup import Lookup
from revisit.sources import scratch

_TILE_KEYS = ("cutting", "region", "low", "high")


@materialized
def find_near_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    projections: int = 48,
    region_rows: int = 512,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link ``embeddings`` (vec_id, embedding) whose cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of directly linked rows),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether that is the
    row's own id). Similarity is computed in double precision. There are no false positives, and
    each true link is found with probability at least ``recall``.

    Null, empty and zero vectors, and vectors with null or non-finite elements, are never linked.
    Vectors of different dimensions are never linked to each other. Duplicate rows link to each
    other, and rows with the same id share a component. A row with a null id has no links, has a
    null component and is kept. Empty input produces empty output.
    """
    vec_id = F.col("vec_id").cast("long")
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        vec_id.isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
        & F.exists(vector, lambda value: value != 0)
    )
    vectors_df = embeddings.select(
        vec_id.alias("vec_id"), F.when(is_valid, vector).alias("vector")
    )
    by_vector = vectors_df.dropna().groupBy("vector")
    distinct_df = by_vector.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    points_df = scratch.stage(
        distinct_df.withColumn("point", F.monotonically_increasing_id())
    )
    depth = max(1, math.ceil(math.log2(max(1, points_df.count() / region_rows))))
    lsh = CosineLSH.calibrated(threshold, recall, projections, depth, seed)
    matches_df = scratch.stage(
        _link_tiles(_assign_tiles(points_df, lsh, tile_rows), lsh)
    )

    row_points_df = scratch.stage(
        Lookup.of(points_df, ["vector"]).attach(vectors_df, "left").drop("vector")
    )
    edges_df = matches_df.select("first_id", "root").union(
        row_points_df.select("vec_id", "first_id")
    )
    link_counts = Lookup.of(
        matches_df.groupBy("point").agg(F.sum("links").alias("links")), ["point"]
    )
    n_links = F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)
    counts_df = link_counts.attach(row_points_df, "left").select(
        "vec_id", n_links.alias("n_links")
    )
    labeled_df = ConnectedComponents.of(edges_df).label(
        counts_df, "vec_id", into="component_id"
    )
    return labeled_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _assign_tiles(points_df: DataFrame, lsh: CosineLSH, tile_rows: int) -> DataFrame:
    """Return one row per point and tile.

    Each region is hash-partitioned into ``strips``, and each tile compares one pair of strips.
    """

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, indices in groups(batch["vector"].value_lengths().to_numpy()):
                rows = batch.take(indices)
                regions = lsh.regions(_to_scaled_matrix(rows["vector"]))
                bounds = np.arange(len(rows) + 1) * lsh.cuttings
                yield rows.append_column("regions", list_array(regions.ravel(), bounds))

    schema = "vector array<double>, first_id long, copies long, point long, regions array<long>"
    hashed_df = scratch.stage(points_df.mapInArrow(assign_regions, schema))
    exploded_df = hashed_df.select(
        "*", F.posexplode("regions").alias("cutting", "region")
    )
    required_strips = F.ceil(F.count("*") / tile_rows).alias("strips")
    strip_counts_df = exploded_df.groupBy("cutting", "region").agg(required_strips)
    oversized_regions = Lookup.of(
        strip_counts_df.filter(F.col("strips") > 1), ["cutting", "region"]
    )
    n_strips = F.coalesce("strips", F.lit(1))
    return (
        oversized_regions.attach(exploded_df, "left")
        .withColumn("strip", F.pmod(F.xxhash64("point"), n_strips))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_strips - 1)))
        .withColumns(
            {"low": F.least("strip", "facing"), "high": F.greatest("strip", "facing")}
        )
        .withColumn("earlier", F.slice("regions", 1, F.col("cutting")))
        .select(
            *_TILE_KEYS, "strip", "point", "first_id", "copies", "earlier", "vector"
        )
    )


def _link_tiles(tiles_df: DataFrame, lsh: CosineLSH) -> DataFrame:
    """Return each matched point's link count and smallest reachable id within each tile."""

    def link_tile(tile: pa.Table) -> pa.Table:
        vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
        low, high = (tile[column][0].as_py() for column in ("low", "high"))
        left_idx, right_idx = (
            np.flatnonzero(tile["strip"].to_numpy() == strip) for strip in (low, high)
        )
        candidate_mask = lsh.colliding(vectors[left_idx], vectors[right_idx])
        if low == high:
            candidate_mask = np.triu(candidate_mask, 1)
        # Avoid double counting: keep a pair only in the first hash table where it shares a region.
        earlier_regions = tile["earlier"].combine_chunks().flatten().to_numpy()
        for regions in earlier_regions.reshape(len(tile), tile["cutting"][0].as_py()).T:
            if candidate_mask.any():
                candidate_mask &= regions[left_idx, None] != regions[right_idx]
        rows, columns = np.nonzero(
            lsh.verified(vectors[left_idx], vectors[right_idx], candidate_mask)
        )
        src = np.concatenate([left_idx[rows], right_idx[columns]])
        dst = np.roll(src, len(rows))
        link_counts = np.bincount(
            src, tile["copies"].to_numpy()[dst], len(tile)
        ).astype(np.int64)
        roots = _find_component_roots(tile["first_id"].to_numpy(), src, dst)
        output_cols = [tile["point"], tile["first_id"], link_counts, roots]
        return pa.table(output_cols, ["point", "first_id", "links", "root"]).filter(
            link_counts > 0
        )

    schema = "point long, first_id long, links long, root long"
    return tiles_df.groupBy(*_TILE_KEYS).applyInArrow(link_tile, schema)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = ids.copy()
    while (roots[src] > roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return roots
