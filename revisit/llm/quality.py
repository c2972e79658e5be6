"""Score text quality with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition
computes a partial sum of the normal equations, so every label is used and only a few matrices are
collected to the driver. Isotonic regression then calibrates ridge scores into probabilities. It is
fitted on closed-form leave-one-out scores, so no separate calibration set is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.llm import texts
from revisit.llm.arrays import list_array
from revisit.llm.staging import materialized, use_small_batches
from revisit.llm.text_statistics import STATISTICS, character_classes, statistics
from revisit.operators.lookup import Lookup
from revisit.sources import scratch

THRESHOLD = 0.7

_BATCH_ROWS = 2048
# Maximum fan-in for the tree aggregation of per-partition matrices.
_MATRICES_AT_ONCE = 16
# Ridge scores are grouped into bins of width 1 / _SCORE_STEPS before calibration.
_SCORE_STEPS = 1000
# Keeps standardization from amplifying statistics that are nearly constant in the training data.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class KernelParams:
    """Kernel ridge regression hyperparameters.

    ``bandwidth`` is in standard deviations of the statistics; ``penalty`` is the L2 strength.
    """

    features: int = 512
    bandwidth: float = 5.0
    penalty: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, kernel: KernelParams
    ) -> FourierMap:
        normal = np.random.default_rng(kernel.seed).normal(
            size=(len(mean), kernel.features // 2)
        )
        return cls(mean, normal / (kernel.bandwidth * stddev[:, None]))

    def __call__(self, values: np.ndarray) -> np.ndarray:
        angles = (values - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Kernel ridge regression model with isotonic calibration.

    The raw score ``prior + fourier(x) @ weights`` is mapped to a probability by interpolating
    between the ``levels`` at ``knots``.
    """

    fourier: FourierMap
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return np.interp(
            self.prior + self.fourier(values) @ self.weights, self.knots, self.levels
        )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, kernel: KernelParams = KernelParams()
) -> QualityModel:
    """Fit a model on ``documents`` (doc_id, text) with binary ``labels`` (doc_id, quality).

    Labels other than 0 or 1 and labels with no matching document are ignored. Multiple labels for
    the same id are averaged. If only one class is present, every text gets that class as its score.
    If there are no labels, every text scores 1.
    """
    marks = labels.filter(F.col("quality").isin(0, 1)).select(texts.doc_id(), "quality")
    marks = marks.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    with scratch.scope(documents.sparkSession):
        examples = _build_examples(
            documents.select(texts.doc_id(), texts.text_bytes()), marks
        )
        prior, feature_map = _fit_feature_map(examples, kernel)
        equations = _normal_equations(examples, feature_map, prior)
        inverse = _compute_ridge_inverse(equations[:, :-1], kernel.penalty)
        weights = inverse @ equations[:, -1]
        bins = _compute_leave_one_out_scores(
            examples, feature_map, prior, weights, inverse
        )
    return QualityModel(
        feature_map, prior, weights, *fit_isotonic(bins or [(prior, prior, 1)])
    )


def with_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Reads only ``text``, without truncation, and requires no shuffle. Null text is scored as an
    empty string. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    use_small_batches(documents.sparkSession)

    @F.arrow_udf("double")
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_classes = character_classes()
        for batch in batches:
            chunks = _split_into_batches(_compute_statistics(batch, char_classes))
            yield pa.array(np.concatenate(list(map(model.probabilities, chunks))))

    scored_df = documents.withColumn("score", predict_proba(texts.text_bytes()))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``with_quality`` predicts as 1, returning only the input columns."""
    packed_df = documents.select("text", F.struct("*").alias("row"))
    return (
        with_quality(packed_df, model, threshold)
        .filter("predicted = 1")
        .select("row.*")
    )


def fit_isotonic(bins: list[tuple[float, float, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to (score, mean label, count) bins and return its knots and levels.

    Uses the pool adjacent violators algorithm.
    """
    pools = []
    for score, mean, count in sorted(bins):
        min_score, total = score, mean * count
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            min_score, _, prev_total, prev_count = pools.pop()
            total, count = total + prev_total, count + prev_count
        pools.append((min_score, score, total, count))
    levels = {knot: total / count for *bounds, total, count in pools for knot in bounds}
    return np.array(list(levels)), np.clip(list(levels.values()), 0, 1)


@materialized
def _build_examples(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the text statistics and label of each labelled row."""

    @F.arrow_udf("array<double>")
    def stats_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_classes = character_classes()
        for batch in batches:
            offsets = np.arange(len(batch) + 1) * len(STATISTICS)
            yield list_array(_compute_statistics(batch, char_classes).ravel(), offsets)

    def with_stats(df: DataFrame) -> DataFrame:
        return df.withColumn("statistics", stats_udf("text")).drop("text")

    # With broadcast labels, join first to skip unlabelled texts. Otherwise compute the statistics
    # first to avoid shuffling the full text.
    lookup = Lookup.of(marks, ["doc_id"])
    return (
        with_stats(lookup.attach(rows))
        if lookup.is_broadcast
        else lookup.attach(with_stats(rows))
    )


def _fit_feature_map(
    examples: DataFrame, kernel: KernelParams
) -> tuple[float, FourierMap]:
    """Return the mean label and a Fourier feature map that standardizes each statistic."""
    stat_cols = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    prior, mean, stddev = examples.agg(
        F.coalesce(F.avg("label"), F.lit(1.0)),
        F.array(*(F.coalesce(F.avg(col), F.lit(0.0)) for col in stat_cols)),
        F.array(
            *(F.greatest(F.stddev_pop(col), F.lit(_MIN_STDDEV)) for col in stat_cols)
        ),
    ).first()
    return prior, FourierMap.draw(np.array(mean), np.array(stddev), kernel)


def _normal_equations(
    examples: DataFrame, feature_map: FourierMap, prior: float
) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` with ``X.T @ (label - prior)`` appended as a column."""
    n_features = 2 * feature_map.frequencies.shape[1]
    shape = (n_features, n_features + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for features, label in _featurize_batches(batches, feature_map):
            total += features.T @ np.column_stack([features, label - prior])
        partition_id = TaskContext.get().partitionId()
        yield pa.record_batch({"part": [partition_id], "total": [total.tobytes()]})

    def sum_matrices(buffers: list[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(buffer).reshape(shape) for buffer in buffers),
            np.zeros(shape),
        )

    def sum_group(group: pa.Table) -> pa.Table:
        total = sum_matrices(group["total"].to_pylist())
        return pa.table({"part": group["part"][:1], "total": [total.tobytes()]})

    # Avoid ``RDD.treeAggregate``, which would leave two extra Python worker pools on each executor.
    partial_sums = examples.mapInArrow(sum_partition, "part long, total binary")
    n_groups = examples.rdd.getNumPartitions()
    while n_groups > _MATRICES_AT_ONCE:
        n_groups = -(-n_groups // _MATRICES_AT_ONCE)
        rekeyed_df = partial_sums.withColumn("part", F.col("part") % n_groups)
        partial_sums = rekeyed_df.groupBy("part").applyInArrow(
            sum_group, partial_sums.schema
        )
    return sum_matrices([row.total for row in partial_sums.collect()])


def _compute_ridge_inverse(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Invert ``gram + penalty * I`` by eigendecomposition.

    This avoids OpenBLAS's threaded LU, which can deadlock after PySpark forks its JVM.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (eigenvalues + penalty) @ eigenvectors.T


def _compute_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierMap,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Bin rows by leave-one-out score and return up to 3,001 (score, mean label, count) tuples."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, label in _featurize_batches(batches, feature_map):
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            score = label - (label - prior - features @ weights) / (1 - leverage)
            score_bin = np.round(np.clip(score, -1, 2) * _SCORE_STEPS) / _SCORE_STEPS
            yield pa.record_batch({"step": score_bin, "label": label})

    bins = examples.mapInArrow(score_batches, "step double, label double").groupBy(
        "step"
    )
    return [tuple(row) for row in bins.agg(F.avg("label"), F.count("*")).collect()]


def _compute_statistics(batch: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    values = [
        statistics(text.as_py().decode(errors="replace"), char_classes)
        for text in batch
    ]
    return np.reshape(values, (-1, len(STATISTICS)))


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierMap
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        values = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
        yield from zip(
            map(feature_map, _split_into_batches(values)),
            _split_into_batches(batch["label"].to_numpy()),
        )


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS))
