"""Logistic calibration of a few numbers."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, share: float, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method.

    Rows are weighted so that label 1 has the given ``share`` of the weight,
    whatever its share in the sample. A step that would raise the loss is
    halved until it does not; labels that ``x`` parts perfectly need that.
    """
    x = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    if not 0 < y.mean() < 1 if len(y) else True:
        w[-1] = np.log((share + 1e-3) / (1 - share + 1e-3))
        return w
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    keep = ridge * np.append(np.ones(len(w) - 1), 1e-6)

    def loss(w: np.ndarray) -> float:
        return float(weight @ np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w)) + keep @ w**2 / 2)

    for _ in range(steps):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + np.diag(keep + 1e-9), x.T @ (weight * (p - y)) + keep * w)
        now = loss(w)
        while np.abs(step).max() >= 1e-8 and loss(w - step) > now:
            step = step / 2
        if np.abs(step).max() < 1e-8:
            break
        w = w - step
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
