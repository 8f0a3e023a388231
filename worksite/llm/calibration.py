"""Turning raw measures of a text into a probability."""

from __future__ import annotations

import numpy as np


class Calibration:
    """Logistic regression on standardised measures and their squares.

    Steps that don't improve the fit are halved, and a ridge keeps the weights
    finite when the classes separate.  With one class only, or no examples,
    every score is the smoothed share of class 1.
    """

    RIDGE = 1.0

    def __init__(self, measures: np.ndarray, labels: np.ndarray):
        y = labels.astype(float)
        self.share = (y.sum() + 0.5) / (len(y) + 1)
        self.weights = None
        if len(y) and 0 < y.mean() < 1:
            self.mean, self.scale = measures.mean(axis=0), measures.std(axis=0) + 1e-9
            self.weights = self._fit(self._expand(measures), y)

    def _expand(self, measures: np.ndarray) -> np.ndarray:
        z = np.clip((measures - self.mean) / self.scale, -8, 8)
        return np.c_[np.ones(len(z)), z, z * z]

    def _fit(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        w = np.zeros(x.shape[1])
        penalty = np.r_[0, np.full(len(w) - 1, self.RIDGE)]

        def loss(w: np.ndarray) -> float:
            margin = x @ w
            return float((np.logaddexp(0, margin) - y * margin).sum() + (penalty * w * w).sum() / 2)

        now = loss(w)
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
            step = np.linalg.solve(curve, x.T @ (y - p) - penalty * w)
            while loss(w + step) > now and np.abs(step).max() > 1e-9:
                step /= 2
            w, before, now = w + step, now, loss(w + step)
            if before - now < 1e-9 * max(1.0, before):
                break
        return w

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        if self.weights is None:
            return np.full(len(measures), self.share)
        return 1 / (1 + np.exp(-np.clip(self._expand(measures) @ self.weights, -500, 500)))
