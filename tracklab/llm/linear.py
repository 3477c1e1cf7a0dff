"""Logistic regression for models fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LogisticModel:
    """Weights over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        margin = ((features - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, weight: np.ndarray | None = None, steps: int = 12) -> LogisticModel:
    """Fit by Newton's method with a squared penalty on the weights.

    Labels are 0 or 1, or chances between. Features that never vary get no
    weight. One class alone gives its own rate everywhere.
    """
    x = np.asarray(features, np.float64)
    y = np.asarray(labels, np.float64)
    w = np.ones(len(y)) if weight is None else np.asarray(weight, np.float64)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale < 1e-9] = np.inf
    x = np.column_stack([(x - mean) / scale, np.ones(len(y))])
    beta = np.zeros(x.shape[1])
    rate = np.clip((w @ y + 0.5) / (w.sum() + 1), 1e-6, 1 - 1e-6)
    beta[-1] = np.log(rate / (1 - rate))
    ridge = np.full(len(beta), penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -35, 35)))
        slope = x.T @ (w * (y - p)) - ridge * beta
        curve = (x * (w * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return LogisticModel(mean, scale, beta[:-1], float(beta[-1]))
