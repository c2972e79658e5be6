"""Brute-force reference implementations for testing logic that SQL cannot express."""

import numpy as np
import pandas as pd


def areas(scores, labels) -> tuple[float, float]:
    """Compute ROC AUC over all positive-negative pairs and PR AUC over all thresholds."""
    scores, labels = np.asarray(scores, float), np.asarray(labels) == 1
    positives = scores[labels, None]
    negatives = scores[None, ~labels]
    roc_auc = np.mean((positives > negatives) + (positives == negatives) / 2)
    threshold_masks = [scores >= threshold for threshold in np.unique(scores)[::-1]]
    recall = [0, *(labels[mask].sum() / labels.sum() for mask in threshold_masks)]
    precision = [labels[mask].mean() for mask in threshold_masks]
    return float(roc_auc), float(np.trapezoid([precision[0], *precision], recall))


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


class LogisticProblem:
    """Elastic net logistic regression objective and solver over min-max scaled features."""

    def __init__(
        self, rows: pd.DataFrame, feature_cols, strength=0.001, l1_share=0.7
    ) -> None:
        self.inputs = list(feature_cols)
        self.labels = rows["label"].to_numpy()
        self.lows = rows[self.inputs].min().to_numpy(float)
        self.highs = rows[self.inputs].max().to_numpy(float)
        self.scaled = self.scale(rows)
        self.spread = self.scaled.std(axis=0, ddof=1)
        self.l1 = strength * l1_share
        self.l2 = strength * (1 - l1_share)

    def scale(self, rows: pd.DataFrame) -> np.ndarray:
        ranges = self.highs - self.lows
        shifted = rows[self.inputs].to_numpy(float) - self.lows
        return np.where(ranges > 0, shifted / np.where(ranges > 0, ranges, 1), 0.5)

    def objective(self, intercept: float, coefs) -> float:
        margins = intercept + self.scaled @ coefs
        std_coefs = coefs * self.spread
        loss = np.mean(np.logaddexp(0, margins) - self.labels * margins)
        return (
            loss
            + self.l1 * np.abs(std_coefs).sum()
            + self.l2 / 2 * (std_coefs**2).sum()
        )

    def solve(self, max_iter: int = 4000) -> tuple[float, np.ndarray]:
        """Fit the intercept and coefficients using accelerated proximal gradient descent."""
        mean = self.scaled.mean(axis=0)
        std = np.where(self.spread > 0, self.spread, 1)
        design = np.column_stack(
            [np.ones(len(self.labels)), (self.scaled - mean) / std]
        )
        penalty_mask = np.arange(design.shape[1]) > 0
        step_size = 4 * len(design) / np.linalg.norm(design, 2) ** 2
        weights = lookahead = np.zeros(design.shape[1])
        for iteration in range(max_iter):
            residuals = sigmoid(np.einsum("ij,j", design, lookahead)) - self.labels
            updated = lookahead - step_size * np.einsum(
                "ij,i", design, residuals
            ) / len(design)
            thresholded = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * self.l1 * penalty_mask, 0
            )
            prev_weights = weights
            weights = thresholded / (1 + step_size * self.l2 * penalty_mask)
            if np.abs(weights - lookahead).max() < 1e-9:
                break
            lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
        coefs = weights[1:] / std
        return weights[0] - mean @ coefs, coefs

    def least_objective(self) -> float:
        return self.objective(*self.solve())

    def best_margins(self, rows: pd.DataFrame) -> np.ndarray:
        intercept, coefs = self.solve()
        return intercept + (self.scale(rows) * coefs).sum(axis=1)
