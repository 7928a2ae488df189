"""Logistic regression for small feature tables on the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass(frozen=True)
class Logistic:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the intercept

    def probability(self, x: np.ndarray) -> np.ndarray:
        z = (np.asarray(x, dtype=float) - self.mean) / self.scale
        return sigmoid(z @ self.weights[:-1] + self.weights[-1])


def fit_logistic(x: np.ndarray, y: np.ndarray, row_weights: np.ndarray | None = None,
                 ridge: float = 1.0, steps: int = 30) -> Logistic:
    """Newton steps on standardised features; ``y`` may hold probabilities.

    Without rows, or with one class only, the ridge keeps the answer finite and near
    the share of positives.
    """
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    w = np.ones(len(y)) if row_weights is None else np.asarray(row_weights, dtype=float)
    if not len(y):
        return Logistic(np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(x.shape[1] + 1))
    mean = np.average(x, axis=0, weights=w)
    scale = np.sqrt(np.average((x - mean) ** 2, axis=0, weights=w))
    scale[scale < 1e-9] = 1
    z = np.column_stack([(x - mean) / scale, np.ones(len(y))])
    penalty = np.full(z.shape[1], ridge)
    penalty[-1] = 1e-3
    beta = np.zeros(z.shape[1])
    for _ in range(steps):
        p = sigmoid(z @ beta)
        gradient = z.T @ (w * (p - y)) + penalty * beta
        curvature = (z * (w * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        beta -= step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return Logistic(mean, scale, beta)
