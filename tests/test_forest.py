import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.models import forest, histograms
from revisit.models.forest import fit_forest
from revisit.models.scaling import scaled_vector
from revisit.models.training import TrainingSet
from revisit.sources import scratch
from tests.compare import get_physical_plan
from tests.tables import RUN_DATE

INPUTS = ["page_views", "unique_deal_views", "page_views_7d"]


def make_noisy_df(spark, n_rows: int, n_partitions: int) -> DataFrame:
    """Build rows with a noisy label that depends on the first two features but not the third."""
    return spark.range(n_rows, numPartitions=n_partitions).selectExpr(
        "pmod(hash(id, 1), 997) AS page_views",
        "pmod(hash(id, 2), 11) AS unique_deal_views",
        "pmod(hash(id, 3), 5) AS page_views_7d",
        "int(page_views + 60 * unique_deal_views + pmod(hash(id, 4), 900) > 1250) AS label",
    )


def get_tree_splits(model: RandomForestClassificationModel) -> list[str]:
    return model.toDebugString.splitlines()[1:]


def assert_scores_match_spark_ml(spark, model: forest.Forest) -> None:
    """Compare scores over multiple batches, with boundary values and values outside the fit range."""
    df = make_noisy_df(spark, 10_077, 1).withColumn(
        "page_views", F.col("page_views") * 1.5 - 99
    )
    predictions = model.trees.transform(
        df.withColumn("features", scaled_vector(model.bounds))
    )
    expected = [
        (*row[: len(df.columns)], row.votes[1]) for row in predictions.collect()
    ]
    assert model.with_probability(df).collect() == expected


def test_fit_forest_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counting_label_udf(row_id):
        rows_read.add(1)
        return row_id % 2

    features = {
        name: F.col("id")
        for name in ("page_views", "unique_deal_views", "page_views_7d")
    }
    df = spark.range(50, numPartitions=1).withColumns(
        features | {"label": counting_label_udf("id")}
    )
    training = TrainingSet.of(df, list(features))
    rows_read_before = rows_read.value
    fit_forest(training, RUN_DATE, trees=2, depth=2)
    assert rows_read.value - rows_read_before == 50


def test_large_input_uses_all_rows_without_fitting_full_forest_in_spark_ml(
    spark, monkeypatch
):
    training = TrainingSet.of(make_noisy_df(spark, 300_000, 3), INPUTS)
    original_fit = RandomForestClassifier._fit

    def spy_fit(estimator, df):
        assert estimator.getNumTrees() != 6
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    model = fit_forest(training, RUN_DATE, trees=6, depth=3)
    assert [record["feats"] for record in model.importance_records()] == INPUTS
    model_path = scratch.new_folder(spark) / "trees"
    model.trees.save(model_path.uri)
    roots_df = spark.read.parquet((model_path / "data").uri).filter("nodeData.id = 0")
    weights = [sum(row.nodeData.impurityStats) for row in roots_df.collect()]
    assert weights == pytest.approx([300_000] * 6, rel=0.01) and len(set(weights)) == 6
    loaded_model = RandomForestClassificationModel.load(model_path.uri)
    assert loaded_model.toDebugString == model.trees.toDebugString


def test_histogram_tree_matches_spark_ml_without_bootstrap(spark, monkeypatch):
    monkeypatch.setattr(histograms, "_POISSON", np.ones(2**16, np.uint8))
    training = TrainingSet.of(make_noisy_df(spark, 8000, 2), INPUTS[:2])
    estimator = RandomForestClassifier(numTrees=1, maxDepth=5, bootstrap=False, seed=1)
    actual = forest._fit_by_histograms(estimator, training)
    expected = estimator.fit(training.vectors())
    assert (
        get_tree_splits(actual) == get_tree_splits(expected)
        and actual.totalNumNodes > 15
    )
    np.testing.assert_allclose(
        *(model.featureImportances.toArray() for model in (actual, expected))
    )
    predictions = [
        model.transform(training.vectors()).collect() for model in (actual, expected)
    ]
    assert predictions[0] == predictions[1]


def test_histogram_forest_is_independent_of_partitioning(spark):
    estimator = RandomForestClassifier(numTrees=3, maxDepth=2, seed=1)
    dfs = (make_noisy_df(spark, 30_000, n_partitions) for n_partitions in (1, 5))
    training_sets = (TrainingSet.of(df, INPUTS) for df in dfs)
    model_a, model_b = (
        forest._fit_by_histograms(estimator, training) for training in training_sets
    )
    assert get_tree_splits(model_a) == get_tree_splits(model_b)


def test_non_root_levels_aggregate_at_most_half_of_rows(spark, monkeypatch):
    rows_weighted = spark.sparkContext.accumulator(0)
    original_bootstrap = histograms._bootstrap

    def spy_bootstrap(hashes, multiplier):
        rows_weighted.add(len(hashes))
        return original_bootstrap(hashes, multiplier)

    monkeypatch.setattr(histograms, "_bootstrap", spy_bootstrap)
    estimator = RandomForestClassifier(numTrees=2, maxDepth=5, seed=1)
    forest._fit_by_histograms(
        estimator, TrainingSet.of(make_noisy_df(spark, 4000, 2), INPUTS)
    )
    assert 2 * 4000 < rows_weighted.value <= 2 * (4000 + 4 * 2000)


def test_histogram_subtraction_matches_brute_force_splits(spark, monkeypatch):
    """Cover a constant feature, sparse features, early leaves and small blocks."""
    monkeypatch.setattr(histograms, "_BLOCK_ROWS", 100)
    rng = np.random.default_rng(0)
    n_trees = 3
    depth = 6
    seed = 7
    bins = rng.integers(0, 32, (3000, 5)) * (
        rng.random((3000, 5)) < [0.3, 1, 0.1, 0, 0.5]
    )
    bins[:, 4] = 31 - bins[:, 4]
    labels = (bins[:, 0] + bins[:, 1] + rng.integers(0, 20, len(bins)) > 30).astype(int)
    hashes = rng.integers(0, 2**64, len(bins), np.uint64)
    records = zip(
        hashes.view(np.int64).tolist(), labels.tolist(), bins.astype(float).tolist()
    )
    df = spark.createDataFrame(records, "hash long, label int, features array<double>")
    bin_edges = [np.arange(31) + 0.5] * 5
    levels = histograms.grow_forest(df, len(bins), bin_edges, n_trees, depth, seed)
    assert len(levels) == depth and 0 < np.mean(levels[-1].gain > 0) < 1

    rng = np.random.default_rng(seed)
    multipliers = rng.integers(0, 2**64, n_trees, np.uint64) | np.uint64(1)
    counts = np.array(
        [histograms._bootstrap(hashes, multiplier) for multiplier in multipliers]
    )
    node_ids_by_tree = np.zeros(counts.shape, int)
    for level in levels:
        candidates = np.sort(rng.random((*level.gain.shape, 5)).argsort()[..., :3])
        for tree, (node_ids, row_weights) in enumerate(zip(node_ids_by_tree, counts)):
            bin_weights = np.zeros((3, level.gain.shape[1], 2, 32))
            for histogram, feature in zip(bin_weights, candidates[tree, node_ids].T):
                np.add.at(
                    histogram, (node_ids, labels, feature.choose(bins.T)), row_weights
                )
            best_splits = histograms._find_best_splits(bin_weights)
            np.testing.assert_array_equal(level.gain[tree], best_splits[:, 1])
            np.testing.assert_array_equal(
                level.sides[tree].reshape(-1, 4), best_splits[:, 2:]
            )
            row_weights *= level.gain[tree, node_ids] > 0
            node_ids += node_ids + (
                level.feature[tree, node_ids].choose(bins.T) > level.cut[tree, node_ids]
            )


def test_bootstrap_counts_are_poisson_and_uncorrelated_across_trees():
    rng = np.random.default_rng(0)
    hashes, multipliers = (
        rng.integers(0, 2**64, size, np.uint64) for size in (200_000, 10)
    )
    counts = np.array(
        [
            histograms._bootstrap(hashes, multiplier)
            for multiplier in multipliers | np.uint64(1)
        ]
    )
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.01)
    np.testing.assert_allclose((counts == 0).mean(axis=1), np.exp(-1), atol=0.005)
    np.testing.assert_allclose(np.cov(counts), np.eye(10), atol=0.02)


@pytest.mark.parametrize("depth", [0, 9])
def test_scores_match_spark_ml_without_row_wise_udf(spark, depth):
    model = fit_forest(
        TrainingSet.of(make_noisy_df(spark, 2000, 1), INPUTS), RUN_DATE, 7, depth
    )
    assert_scores_match_spark_ml(spark, model)
    assert "UDF(" not in get_physical_plan(
        model.with_probability(make_noisy_df(spark, 1, 1))
    )


def test_deep_tree_scores_match_spark_ml(spark):
    model = fit_forest(
        TrainingSet.of(make_noisy_df(spark, 4000, 1), INPUTS), RUN_DATE, 2, 16
    )
    assert max(tree.depth for tree in model.trees.trees) > 12
    assert_scores_match_spark_ml(spark, model)
