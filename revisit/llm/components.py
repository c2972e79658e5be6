"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.operators.lookup import Lookup
from revisit.sources import scratch


@dataclass(frozen=True)
class ConnectedComponents:
    """Maps each non-root node to its root, the smallest node in its component."""

    roots: Lookup

    @classmethod
    def of(cls, edges_df: DataFrame) -> ConnectedComponents:
        """Compute connected components from a two-column edge list of node ids.

        Each pass links every node to its smallest neighbor and contracts the resulting trees into
        their roots, until no edges remain. This takes O(log n) passes for any graph. To handle skew
        from high-degree nodes, edges are aggregated with ``min`` before the shuffle and joins on
        those nodes are salted.
        """
        active_df = _orient_edges(edges_df)
        forest = cls._flattened(_get_min_neighbors(active_df))
        while not (
            active_df := _orient_edges(
                forest.label(forest.label(active_df, "high"), "low")
            )
        ).isEmpty():
            forest = cls._flattened(
                forest.roots.table.union(_get_min_neighbors(active_df))
            )
        return forest

    def joined_by(self, edges_df: DataFrame) -> ConnectedComponents:
        """Return the components that result from adding ``edges_df`` to the graph."""
        return ConnectedComponents.of(self.roots.table.union(edges_df))

    def label(self, df: DataFrame, node_col: str, into: str | None = None) -> DataFrame:
        """Write each node's component id to the column ``into``, or overwrite ``node_col``."""
        joined_df = self.roots.attach(df.withColumn("_node", F.col(node_col)), "left")
        return joined_df.withColumn(
            into or node_col, F.coalesce("_root", node_col)
        ).drop("_node", "_root")

    @classmethod
    def _flattened(cls, parents_df: DataFrame) -> ConnectedComponents:
        """Resolve each node to its root by pointer jumping, halving the tree depth on each pass."""
        forest = cls(Lookup.of(parents_df, ["_node"]))
        while True:
            pointers_df = forest.roots.table.toDF("node", "parent")
            ancestors_df = scratch.stage(
                forest.label(pointers_df, "parent", into="ancestor")
            )
            if ancestors_df.filter(F.col("ancestor") != F.col("parent")).isEmpty():
                return forest
            compressed_df = ancestors_df.select("node", "ancestor").toDF(
                "_node", "_root"
            )
            forest = cls(Lookup.of(compressed_df, ["_node"]))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Orient each edge from the larger node to the smaller one and drop self-loops."""
    node_cols = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    return scratch.stage(oriented_df.filter(F.col("high") > F.col("low")))


def _get_min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias("_node")).agg(
        F.min("low").alias("_root")
    )
