"""Random forest model, used as a benchmark for or an alternative to logistic regression."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.columns import COPIES, LABEL, PROBABILITY
from revisit.functions.fence import with_pushdown_barrier
from revisit.functions.hashing import row_hash
from revisit.models import histograms
from revisit.models.branches import CompiledForest
from revisit.models.linear import LinearModel, bounds_to_record
from revisit.models.saved_trees import as_spark_model, extract_nodes
from revisit.models.scaling import Bounds, scaled_array, scaled_vector
from revisit.models.training import TrainingSet
from revisit.operators.repeats import repeat_rows_with_index
from revisit.operators.sampling import SEED
from revisit.sources import scratch

FOREST = "forest"

NUM_TREES = 100
TREE_DEPTH = 9

# Spark's estimator stores a bootstrap count and a node id per tree for each row: about 2 kB a row.
_ESTIMATOR_ROWS = 250_000
_ESTIMATOR_TASKS = 8

# Rows with similar values in these columns take the same branches, so sorting by them improves
# CPU cache locality.
_ACTIVITY_COLUMNS = ("page_views", "unique_deal_views", "page_views_7d")


@dataclass(frozen=True)
class Forest:
    """A fitted forest identified by ``uid``. The trees are large, so ``load`` is called lazily."""

    retrain_date: date
    bounds: Bounds
    uid: str
    load: Callable[[], RandomForestClassificationModel] = field(
        compare=False, repr=False
    )

    @cached_property
    def trees(self) -> RandomForestClassificationModel:
        return self.load()

    def to_record(self) -> dict:
        """Serialize the model metadata, excluding the trees."""
        metadata = {"kind": FOREST, "retrain_date": self.retrain_date, "uid": self.uid}
        return metadata | bounds_to_record(self.bounds)

    def with_probability(
        self, cleaned_df: DataFrame, output_col: str = PROBABILITY
    ) -> DataFrame:
        """Add the predicted visit probability without shuffling the input."""
        if compiled := CompiledForest.of(
            extract_nodes(cleaned_df.sparkSession, self.trees), len(self.bounds)
        ):
            features_df = with_pushdown_barrier(
                cleaned_df, "features", scaled_array(self.bounds)
            )
            scored_df = with_pushdown_barrier(
                features_df, output_col, compiled.probability(F.col("features"))
            )
            return scored_df.drop("features")
        votes_df = self.trees.transform(
            cleaned_df.withColumn("features", scaled_vector(self.bounds))
        )
        scored_df = with_pushdown_barrier(
            votes_df, output_col, vector_to_array("votes")[1]
        )
        return scored_df.drop("features", "votes")

    def importance_records(self) -> list[dict]:
        """Return impurity-based feature importances in descending order."""
        importances = zip(self.bounds, self.trees.featureImportances.toArray().tolist())
        ranked = sorted(importances, key=lambda pair: -pair[1])
        cumulative = accumulate(importance for _, importance in ranked)
        return [
            {
                "feats": r.name,
                "importance": importance,
                "importance_rank": rank,
                "cumulative_importance": total,
            }
            for rank, ((r, importance), total) in enumerate(
                zip(ranked, cumulative), start=1
            )
        ]


Model = LinearModel | Forest


def fit_forest(
    training: TrainingSet,
    retrain_date: date,
    trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
    seed: int = SEED,
) -> Forest:
    """Fit a forest that is deterministic given the rows and seed, on any partitioning or cluster.

    Uses Spark's estimator for up to 250,000 rows. Larger training sets use ``histograms``, which
    implements the same algorithm with its own random sampling.

    Raises ``MissingLabelError`` unless both labels are present.
    """
    training.require_both_labels()
    estimator = RandomForestClassifier(
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=-1,
        probabilityCol="votes",
    )
    if training.n_rows > _ESTIMATOR_ROWS and depth > 0:
        model = _fit_by_histograms(estimator, training)
    else:
        model = _fit_by_estimator(estimator, training)
    model.setRawPredictionCol("").setPredictionCol("")
    return Forest(retrain_date, training.bounds, model.uid, lambda: model)


def _fit_by_estimator(
    estimator: RandomForestClassifier, training: TrainingSet
) -> RandomForestClassificationModel:
    """Fit Spark's estimator on rows partitioned and sorted deterministically by value.

    Bootstrap counts depend on row position, so this also ensures that a lost partition is
    recomputed with its original counts.
    """
    partitioned_df = _with_row_hash(training, estimator.getSeed()).repartition(
        _ESTIMATOR_TASKS, "_hash"
    )
    # The estimator evaluates its input three times. Persist to disk to keep memory free for it.
    sorted_df = partitioned_df.sortWithinPartitions(
        *_ACTIVITY_COLUMNS, "_hash"
    ).persist(StorageLevel.DISK_ONLY)
    try:
        return estimator.fit(replace(training, rows=sorted_df).vectors())
    finally:
        sorted_df.unpersist()


def _fit_by_histograms(
    estimator: RandomForestClassifier, training: TrainingSet
) -> RandomForestClassificationModel:
    spark = training.rows.sparkSession
    seed = estimator.getSeed()
    n_trees = estimator.getNumTrees()
    depth = estimator.getMaxDepth()
    with scratch.scope(spark):
        hashed_df = scratch.stage(_with_row_hash(training, seed))
        train_df = hashed_df.select("_hash", LABEL, scaled_array(training.bounds))
        train_df = train_df.toDF("hash", "label", "features")
        bin_edges = histograms.compute_bin_edges(train_df, training.n_rows)
        levels = histograms.grow_forest(
            train_df, training.n_rows, bin_edges, n_trees, depth, seed
        )
    return as_spark_model(spark, estimator, levels, bin_edges)


def _with_row_hash(training: TrainingSet, seed: int) -> DataFrame:
    """Return the label, features and a ``_hash``. Duplicates are indexed to hash differently."""
    grouped = training.rows.groupBy(LABEL, *(r.name for r in training.bounds))
    indexed_df = repeat_rows_with_index(grouped.agg(F.count("*").alias(COPIES)))
    return indexed_df.withColumn("_hash", row_hash(indexed_df.schema.fields, seed))
