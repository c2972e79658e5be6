"""Cluster near-duplicate texts using MinHash LSH with tensored banding.

Documents that share a bucket in any hash table are candidates, and each edge is verified on the
full shingle sets. Only connected components are needed, so buckets are never expanded into pairs:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each document is compared with its most frequent bucket leader. This connects a near-duplicate
   cluster of any size with one comparison per member.
3. A bucket is unresolved while it spans multiple components. Members are pruned if too few of their
   shingles occur in other components, which removes documents that only share boilerplate.
4. Unresolved buckets with common members form a bucket group (``tangle``). Members outside its main
   component (``stray``) are compared with all its members in tiles, each yielding a spanning forest.

Steps 3 and 4 do not reduce recall. Only step 4 is superlinear: per bucket group, it costs the number
of members outside the main component times the total number of members, which is large only when
many texts fall just below the similarity threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from revisit.llm import texts
from revisit.llm.arrays import list_array, offsets, rebatch_by_text_bytes
from revisit.llm.components import ConnectedComponents
from revisit.llm.shingles import (
    Banding,
    JaccardSimilarity,
    count_overlaps,
    shingle_hashes,
)
from revisit.llm.staging import materialized
from revisit.operators.lookup import Lookup
from revisit.sources import scratch

_BLOCK_BYTES = 4 * 1024 * 1024

# Target number of shingles per side of a tile, and the fixed overhead counted for each text.
_STRIP_SHINGLES = 400_000
_TEXT_SHINGLES = 400


@materialized
def find_near_copies(
    documents: DataFrame,
    likeness: JaccardSimilarity = JaccardSimilarity(),
    banding: Banding = Banding(),
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text) into connected components of similar texts.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's
    smallest id) and ``kept`` (whether the two ids match). Edges have no false positives. The default
    false negative rate is 1 in 10,000 pairs at a similarity of 0.75, and 4 in a million at 0.8; see
    ``Banding.miss_rate``.

    Null texts and texts with no words have no shingles and match nothing. A text shorter than the
    shingle width forms one shingle, and long texts are not truncated. Rows with the same id share a
    component. A row with a null id matches nothing, has a null component and is kept. Empty input
    produces empty output.
    """
    rows = documents.select(texts.doc_id(), texts.text_bytes())
    sketches = scratch.stage(_compute_sketches(rows, likeness.width, banding))
    valid_sketches = sketches.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    distinct_sketches = scratch.stage(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.first("size").alias("size"),
            F.first("halves").alias("halves"),
            F.count("*").alias("copies"),
        )
    )
    representatives = distinct_sketches.filter(F.col("copies") > 1).select(
        "digest", F.col("doc_id").alias("original")
    )
    digest_matches = Lookup.of(representatives, ["digest"]).attach(
        valid_sketches.select("digest", "doc_id")
    )

    members = scratch.stage(_assign_lsh_buckets(distinct_sketches))
    candidates = Lookup.of(members.select("doc_id").distinct(), ["doc_id"])
    text_lookup = Lookup.of(candidates.attach(rows).distinct(), ["doc_id"])
    edges = _verify_pairs(
        scratch.stage(_with_most_frequent_leader(members)), text_lookup, likeness
    )
    components = ConnectedComponents.of(
        edges.union(digest_matches.select("doc_id", "original"))
    )

    members = _filter_unresolved_buckets(
        components.label(members, "doc_id", into="component")
    )
    if not members.isEmpty():
        members = _filter_unresolved_buckets(
            _filter_by_shingle_overlap(members, text_lookup, likeness)
        )
    if not members.isEmpty():
        components = components.joined_by(
            _find_spanning_edges(_build_tiles(members, text_lookup), likeness)
        )

    sizes = sketches.select("doc_id", F.col("size").alias("n_shingles"))
    labelled = components.label(sizes, "doc_id", into="component_id")
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: JaccardSimilarity = JaccardSimilarity(),
    banding: Banding = Banding(),
) -> DataFrame:
    """Return the rows ``find_near_copies`` keeps, with all columns."""
    duplicates = find_near_copies(documents, likeness, banding).filter("NOT kept")
    duplicate_lookup = Lookup.of(
        duplicates.select("doc_id", "kept").distinct(), ["doc_id"]
    )
    joined = duplicate_lookup.attach(
        documents.select(texts.doc_id(), F.struct("*").alias("row")), "left"
    )
    return joined.filter(F.col("kept").isNull()).select("row.*")


def _compute_sketches(rows: DataFrame, width: int, banding: Banding) -> DataFrame:
    """Compute each text's shingle count, 128-bit shingle set digest and LSH half-keys."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutations = banding.permutations()
        for batch in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
            shingle_sets = [
                shingle_hashes(text, width) for text in batch["text"].to_pylist()
            ]
            half_keys = [
                banding.half_keys(hashes, permutations) for hashes in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": list(map(len, shingle_sets)),
                    "digest": list(map(xxh3_128_digest, shingle_sets)),
                    "halves": list_array(
                        np.concatenate(half_keys), offsets(list(map(len, half_keys)))
                    ),
                }
            )

    return rows.mapInArrow(
        sketch_batches, "doc_id long, size long, digest binary, halves array<long>"
    )


def _assign_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per document and LSH bucket, skipping half-keys that occur only once."""
    half_keys = sketches.select("doc_id", "size", F.explode("halves").alias("half"))
    shared_keys = (
        half_keys.groupBy("half").count().filter(F.col("count") > 1).select("half")
    )
    by_document = (
        Lookup.of(shared_keys, ["half"]).attach(half_keys).groupBy("doc_id", "size")
    )
    return (
        by_document.agg(F.collect_set("half").alias("halves"))
        .withColumn("first", F.explode("halves"))
        .withColumn("second", F.explode("halves"))
        .filter(F.col("first") < F.col("second"))
        .select(F.xxhash64("first", "second").alias("bucket"), "doc_id", "size")
    )


def _with_most_frequent_leader(members: DataFrame) -> DataFrame:
    """Pair each document with its most frequent bucket leader (smallest id), other than itself."""
    leaders = members.groupBy("bucket").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("n")
    )
    with_leader = Lookup.of(
        leaders.filter(F.col("n") > 1).drop("n"), ["bucket"]
    ).attach(members)
    pair_counts = (
        with_leader.filter(F.col("other") != F.col("doc_id"))
        .groupBy("doc_id", "other")
        .count()
    )
    top_leader = F.max_by("other", F.struct("count", "other")).alias("other")
    return pair_counts.groupBy("doc_id").agg(top_leader)


def _verify_pairs(
    pairs: DataFrame, text_lookup: Lookup, likeness: JaccardSimilarity
) -> DataFrame:
    """Keep the ``pairs`` that meet the similarity threshold. Only the second id may be skewed."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["first_text"], batch["text"])
            is_similar = [
                likeness.holds(left.as_py(), right.as_py())
                for left, right in text_pairs
            ]
            yield batch.select(["first", "doc_id"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    with_first_text = text_lookup.attach(pairs, skewed=False).toDF(
        "first", "doc_id", "first_text"
    )
    with_both_texts = text_lookup.attach(
        with_first_text, keys_from=pairs.toDF("first", "doc_id")
    )
    return with_both_texts.mapInArrow(verify_batches, "first long, doc_id long")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding each bucket's minimum id and size."""
    members = members.select("bucket", "doc_id", "size", "component")
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        F.min("size").alias("least_size"),
        _spans_components(),
    )
    unresolved_buckets = Lookup.of(buckets.filter("spans").drop("spans"), ["bucket"])
    return scratch.stage(unresolved_buckets.attach(members))


def _spans_components() -> Column:
    return (F.min("component") < F.max("component")).alias("spans")


def _filter_by_shingle_overlap(
    members: DataFrame, text_lookup: Lookup, likeness: JaccardSimilarity
) -> DataFrame:
    """Keep members whose shingle overlap with other components could meet the threshold."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
            shingle_sets = [
                shingle_hashes(text, likeness.width)
                for text in batch["text"].to_pylist()
            ]
            indices = np.repeat(
                np.arange(len(shingle_sets)), list(map(len, shingle_sets))
            )
            exploded = batch.select(["doc_id", "component"]).take(indices)
            yield exploded.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    rows = text_lookup.attach(
        members.select("doc_id", "component").distinct(), skewed=False
    )
    shingles = scratch.stage(
        rows.mapInArrow(explode_shingles, "doc_id long, component long, shingle long")
    )
    shingle_flags = shingles.groupBy("shingle").agg(_spans_components())
    shared_shingles = Lookup.of(
        shingle_flags.filter("spans").drop("spans"), ["shingle"]
    ).attach(shingles)
    overlap_counts = Lookup.of(
        shared_shingles.groupBy("doc_id").agg(F.count("*").alias("reach")), ["doc_id"]
    )
    can_match = likeness.reached(
        F.col("reach"), F.col("size"), F.greatest("reach", "least_size")
    )
    return overlap_counts.attach(members, skewed=False).filter(can_match)


def _build_tiles(members: DataFrame, text_lookup: Lookup) -> DataFrame:
    """Assign texts to the tiles of each bucket group's comparison matrix.

    A tile pairs a ``row`` block of members outside the main component with a ``column`` block drawn
    from all members.
    """
    bucket_groups = ConnectedComponents.of(
        members.select("doc_id", "leader").distinct()
    )
    documents = members.select("doc_id", "size", "component").distinct()
    documents = scratch.stage(bucket_groups.label(documents, "doc_id", into="tangle"))
    weight = F.sum(F.col("size") + _TEXT_SHINGLES).alias("weight")
    grid_shapes = (
        documents.groupBy("tangle", "component")
        .agg(weight)
        .groupBy("tangle")
        .agg(
            F.max_by("component", "weight").alias("main"),
            F.ceil((F.sum("weight") - F.max("weight")) / _STRIP_SHINGLES).alias("rows"),
            F.ceil(F.sum("weight") / _STRIP_SHINGLES).alias("columns"),
        )
    )
    with_grid = text_lookup.attach(
        Lookup.of(grid_shapes, ["tangle"]).attach(documents), skewed=False
    )

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    base_cols = ("tangle", "doc_id", "component", "text")
    outside_main = with_grid.filter(F.col("component") != F.col("main"))
    left = outside_main.select(
        *base_cols, hash_to_block("rows"), explode_blocks("columns"), F.lit(True)
    )
    right = with_grid.select(
        *base_cols, explode_blocks("rows"), hash_to_block("columns"), F.lit(False)
    )
    return left.union(right).toDF(*base_cols, "row", "column", "stray")


def _find_spanning_edges(tiles: DataFrame, likeness: JaccardSimilarity) -> DataFrame:
    """Return verified edges that form a spanning forest over the components in each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        doc_texts = tile["text"].to_pylist()
        doc_ids = tile["doc_id"].to_numpy()
        is_left = tile["stray"].to_numpy()
        component = tile["component"].to_numpy().copy()
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(~is_left)
        shingle_sets = [shingle_hashes(text, likeness.width) for text in doc_texts]
        sizes = np.array(list(map(len, shingle_sets)))
        overlaps = count_overlaps(
            [shingle_sets[i] for i in left], [shingle_sets[j] for j in right]
        )
        edges = []
        for i, is_similar in zip(
            left, likeness.reached(overlaps, sizes[left, None], sizes[right])
        ):
            candidates = right[is_similar]
            while len(candidates := candidates[component[candidates] != component[i]]):
                j, candidates = candidates[0], candidates[1:]
                if likeness.holds(doc_texts[i], doc_texts[j]):
                    edges.append((doc_ids[i], doc_ids[j]))
                    component[component == component[j]] = component[i]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other"]
        )

    return tiles.groupBy("tangle", "row", "column").applyInArrow(
        find_tile_edges, "doc_id long, other long"
    )
