"""Fit logistic regressions for all folds and penalties in a few shared passes over the data.

Spark's solver re-caches the data for every fit and scans it about fifty times. With this few
features, each pass can also aggregate the Hessian, so proximal Newton reaches the same optimum in
fewer than ten. Nothing is cached, and each task emits only one matrix per model.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.columns import LABEL
from revisit.functions import sql
from revisit.models.linear import LinearModel
from revisit.models.logistic import MAX_ITERATIONS, Penalty
from revisit.models.training import TrainingSet

# Stop once a step's predicted decrease falls below this fraction of the objective.
_TOLERANCE = 1e-7

_MAX_SWEEPS = 1000
_MIN_STEP = 1e-8

# Small enough for a batch to stay in the CPU cache while each model reads it in turn.
_BATCH_ROWS = 2048


def fit_folds(
    folds_df: DataFrame,
    training_sets: Sequence[TrainingSet],
    retrain_date: date,
    penalties: Sequence[Penalty],
) -> list[list[LinearModel]]:
    """Fit one model per held-out fold and penalty, equivalent to ``logistic.fit_logistic``.

    ``training_sets[k]`` describes the rows of ``folds_df`` whose ``fold`` is not ``k``.
    """
    states_by_fold = [
        [_FitState(training, penalty) for penalty in penalties]
        for training in training_sets
    ]
    columns = ("fold", LABEL, *(sql.name(r.name) for r in training_sets[0].bounds))
    packed_df = folds_df.selectExpr(
        f"{sql.array(f'double({column})' for column in columns)} AS numbers"
    )
    for _ in range(MAX_ITERATIONS):
        active_by_fold = [
            [state for state in states if not state.done] for states in states_by_fold
        ]
        active_states = [state for states in active_by_fold for state in states]
        if not active_states:
            break
        for state, sums in zip(
            active_states, _sum_loss_and_derivatives(packed_df, active_by_fold)
        ):
            state.advance(sums)
    return [
        [state.model(retrain_date) for state in states] for states in states_by_fold
    ]


class _FitState:
    """Solver state for one fit. ``weights`` is the intercept, then scaled-feature coefficients."""

    def __init__(self, training: TrainingSet, penalty: Penalty) -> None:
        training.require_both_labels()
        self.training, self.done = training, False
        self.weights = np.zeros(len(training.bounds) + 1)
        self.weights[0] = math.log(
            training.n_positive / (training.n_rows - training.n_positive)
        )
        self._l1 = penalty.strength * penalty.l1_share
        self._l2 = penalty.strength - self._l1
        self._best = self.weights
        self._least = math.inf
        self._spread = None

    def model(self, retrain_date: date) -> LinearModel:
        intercept, *coefs = self.weights.tolist()
        return LinearModel(retrain_date, intercept, tuple(coefs), self.training.bounds)

    def advance(self, sums: np.ndarray) -> None:
        """Take a proximal Newton step, or halve the previous step if the objective increased."""
        n_rows = self.training.n_rows
        n_weights = len(self.weights)
        [loss], gradient, hessian = np.split(sums / n_rows, [1, 1 + n_weights])
        hessian = hessian.reshape(n_weights, n_weights)
        # The intercept is not regularised, so centring the features removes it from the subproblem.
        intercept_hessian = hessian[0, 0]
        means = hessian[0, 1:] / hessian[0, 0]
        centred_hessian = hessian[1:, 1:] - intercept_hessian * np.outer(means, means)
        if self._spread is None:
            # Rows are equally weighted at the start, so the Hessian gives the feature variances.
            variance = (
                np.diag(centred_hessian) / intercept_hessian * n_rows / (n_rows - 1)
            )
            self._spread = np.sqrt(np.where(variance > 0, variance, 1))
        coefs = self.weights[1:] * self._spread
        objective = loss + self._penalty(coefs)
        if objective > self._least:
            self.weights = (self.weights + self._best) / 2
            return
        self._best, self._least = self.weights, objective
        coef_gradient = (gradient[1:] - gradient[0] * means) / self._spread
        new_coefs = self._minimum(
            coefs, coef_gradient, centred_hessian / np.outer(self._spread, self._spread)
        )
        intercept = (
            self.weights[0]
            - gradient[0] / intercept_hessian
            - means @ ((new_coefs - coefs) / self._spread)
        )
        self.weights = np.append(intercept, new_coefs / self._spread)
        predicted_decrease = gradient[0] ** 2 / intercept_hessian + coef_gradient @ (
            coefs - new_coefs
        )
        self.done = (
            predicted_decrease + self._penalty(coefs) - self._penalty(new_coefs)
            < _TOLERANCE * objective
        )

    def _penalty(self, standardised_coefs: np.ndarray) -> float:
        return (
            self._l1 * np.abs(standardised_coefs).sum()
            + self._l2 / 2 * (standardised_coefs**2).sum()
        )

    def _minimum(
        self, initial_coefs: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Minimise the penalised quadratic model at ``initial_coefs`` by coordinate descent."""
        coefs = initial_coefs.copy()
        gradient = gradient.copy()
        hessian_diag = np.diag(hessian)
        for _ in range(_MAX_SWEEPS):
            previous_coefs = coefs.copy()
            for index in np.flatnonzero(hessian_diag + self._l2 > 0):
                rho = hessian_diag[index] * coefs[index] - gradient[index]
                new_coef = math.copysign(max(abs(rho) - self._l1, 0), rho) / (
                    hessian_diag[index] + self._l2
                )
                if new_coef != coefs[index]:
                    gradient += hessian[index] * (new_coef - coefs[index])
                    coefs[index] = new_coef
            if np.abs(coefs - previous_coefs).max() < _MIN_STEP:
                break
        return coefs


def _sum_loss_and_derivatives(
    df: DataFrame, states_by_fold: Sequence[Sequence[_FitState]]
) -> np.ndarray:
    """Return one row per fit: the log loss, gradient and Hessian summed over its training rows.

    The ``numbers`` column holds each input row's fold, label and features.
    """
    fold_params = [
        (
            fold,
            np.array([[r.low] for r in states[0].training.bounds]),
            np.array(
                [
                    [0 if r.is_constant else 1 / r.width]
                    for r in states[0].training.bounds
                ]
            ),
            np.array([state.weights for state in states]),
        )
        for fold, states in enumerate(states_by_fold)
        if states
    ]
    [n_weights] = {len(state.weights) for states in states_by_fold for state in states}
    n_stats = 1 + n_weights + n_weights * n_weights

    def accumulate(
        totals: np.ndarray, design: np.ndarray, label: np.ndarray, weights: np.ndarray
    ) -> None:
        margins = weights @ design
        odds = np.exp(-np.abs(margins))
        totals[:, 0] += (np.maximum(margins, 0) + np.log1p(odds) - label * margins).sum(
            axis=1
        )
        totals[:, 1 : 1 + n_weights] += (
            np.where(margins > 0, 1, odds) / (1 + odds) - label
        ) @ design.T
        for total, stddev in zip(totals, np.sqrt(odds) / (1 + odds)):
            weighted = design * stddev
            total[1 + n_weights :] += (weighted @ weighted.T).ravel()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(weights), n_stats)) for *_, weights in fold_params]
        for batch in batches:
            matrix = batch["numbers"].flatten().to_numpy().reshape(-1, 1 + n_weights)
            for start in range(0, len(batch), _BATCH_ROWS):
                block = matrix[start : start + _BATCH_ROWS].T.copy()
                for totals, (fold, mins, scale_factors, weights) in zip(
                    sums, fold_params
                ):
                    design = block[1:].compress(block[0] != fold, axis=1)
                    label = design[0].copy()
                    design[0] = 1
                    design[1:] -= mins
                    design[1:] *= scale_factors
                    accumulate(totals, design, label, weights)
        values = np.concatenate(sums).ravel()
        yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    partial_sums_df = df.mapInArrow(aggregate_partition, "place long, value double")
    sums_table = (
        partial_sums_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    return sums_table.sort_by("place")["value"].to_numpy().reshape(-1, n_stats)
