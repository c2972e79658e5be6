"""Build a Spark ML forest from tree levels and extract its nodes, via the ML persistence format."""

import json
import time
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from revisit.models.histograms import TreeLevel, gini
from revisit.sources import scratch
from revisit.sources.local import create_local_df

_PACKAGE = "org.apache.spark.ml.classification"
_TREE_SCHEMA = {"treeID": "int", "metadata": "string", "weights": "double"}
_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
>"""


def as_spark_model(
    spark: SparkSession,
    estimator: RandomForestClassifier,
    levels: list[TreeLevel],
    bin_edges: list[np.ndarray],
) -> RandomForestClassificationModel:
    """Build a Spark ML model from the tree levels and the estimator's parameters."""

    def build_metadata(
        model_type: str, uid: str, params: Iterable, **extra_fields: int
    ) -> str:
        return json.dumps(
            {
                "class": f"{_PACKAGE}.{model_type}ClassificationModel",
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
                "uid": uid,
                "paramMap": {
                    param.name: estimator.getOrDefault(param) for param in params
                },
                "defaultParamMap": {},
            }
            | extra_fields
        )

    trees = range(len(levels[0].gain))
    sizes = {"numFeatures": len(bin_edges), "numClasses": 2, "numTrees": len(trees)}
    params = filter(estimator.isDefined, estimator.params)
    tree_metadata = (
        {
            "treeID": tree,
            "metadata": build_metadata("DecisionTree", f"dtc_{tree}", ()),
            "weights": 1.0,
        }
        for tree in trees
    )
    nodes = pa.Table.from_pylist(
        [
            {"treeID": tree, "nodeData": n}
            for tree in trees
            for n in _build_tree_nodes(levels, bin_edges, tree)
        ]
    )
    with scratch.scope(spark):
        model_dir = scratch.new_folder(spark)
        (model_dir / "metadata").write_text(
            build_metadata("RandomForest", estimator.uid, params, **sizes)
        )
        create_local_df(spark, tree_metadata, _TREE_SCHEMA).write.parquet(
            (model_dir / "treesMetadata").uri
        )
        spark.createDataFrame(nodes, _NODE_SCHEMA).write.parquet(
            (model_dir / "data").uri
        )
        return RandomForestClassificationModel.load(model_dir.uri)


def extract_nodes(
    spark: SparkSession, model: RandomForestClassificationModel
) -> pa.Table:
    """Return each node's split and class weights, sorted by tree and node ``number``."""
    columns = {
        "number": "id",
        "left": "leftChild",
        "right": "rightChild",
        "feature": "split.featureIndex",
        "limit": "get(split.leftCategoriesOrThreshold, 0)",
        "negative": "impurityStats[0]",
        "positive": "impurityStats[1]",
    }
    with scratch.scope(spark):
        model_dir = scratch.new_folder(spark) / "trees"
        model.save(model_dir.uri)
        saved_df = spark.read.schema(_NODE_SCHEMA).parquet((model_dir / "data").uri)
        nodes_df = saved_df.select("treeID", "nodeData.*").selectExpr(
            "treeID", *columns.values()
        )
        table = nodes_df.toDF("tree", *columns).toArrow()
    return table.sort_by([("tree", "ascending"), ("number", "ascending")]).drop_columns(
        "tree"
    )


def _build_tree_nodes(
    levels: list[TreeLevel], bin_edges: list[np.ndarray], tree: int
) -> list[dict]:
    """Build a tree's nodes in preorder, pruning sibling leaves with equal predictions like Spark."""
    nodes = []

    def build_split(feature: int, thresholds: list[float]) -> dict:
        return {
            "featureIndex": feature,
            "leftCategoriesOrThreshold": thresholds,
            "numCategories": -1,
        }

    def visit(depth: int, position: int, weights: np.ndarray) -> dict:
        node = {
            "id": len(nodes),
            "prediction": float(weights[1] > weights[0]),
            "impurity": float(gini(weights)),
            "impurityStats": weights.tolist(),
            "rawCount": int(weights.sum()),
            "gain": -1.0,
            "leftChild": -1,
            "rightChild": -1,
            "split": build_split(-1, []),
        }
        nodes.append(node)
        if depth == len(levels) or levels[depth].gain[tree, position] <= 0:
            return node
        level, index = levels[depth], (tree, position)
        left, right = (
            visit(depth + 1, 2 * position + side, level.sides[index][side])
            for side in (0, 1)
        )
        if len(nodes) == node["id"] + 3 and left["prediction"] == right["prediction"]:
            del nodes[-2:]
            return node
        feature = int(level.feature[index])
        node |= {
            "gain": float(level.gain[index]),
            "leftChild": left["id"],
            "rightChild": right["id"],
            "split": build_split(
                feature, [float(bin_edges[feature][level.cut[index]])]
            ),
        }
        return node

    visit(0, 0, levels[0].sides[tree, 0].sum(axis=0))
    return nodes
