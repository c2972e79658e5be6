"""One linear support vector machine on sparse rows, small enough to be fitted inside a task."""

from collections.abc import Sequence

import numpy as np

_MAX_EPOCHS = 40
_TOLERANCE = 0.05


def fit_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    width: int,
    cost: float,
) -> np.ndarray:
    """The weights that minimise ``|w|² / 2 + cost * Σ max(0, 1 - sign * w·row)²``.

    A row is its distinct column numbers and their values. This is dual coordinate descent (Hsieh
    and others, 2008), visiting the rows in a fixed random order.
    """
    weights = np.zeros(width)
    duals = np.zeros(len(rows))
    slack = 1 / (2 * cost)
    curvatures = [values @ values + slack for _, values in rows]
    random = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        worst = 0.0
        for row in random.permutation(len(rows)):
            columns, values = rows[row]
            slope = signs[row] * (weights[columns] @ values) - 1 + slack * duals[row]
            step = max(-duals[row], -slope / curvatures[row])
            if step:
                duals[row] += step
                weights[columns] += step * signs[row] * values
                worst = max(worst, abs(slope))
        if worst < _TOLERANCE:
            break
    return weights
