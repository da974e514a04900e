"""Logistic regression on a few figures per text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Logistic:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> Logistic:
        """Newton's method with a ridge penalty; without rows of both classes it gives their share."""
        centre = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
        scale = np.maximum(x.std(axis=0), 1e-9) if len(x) else np.ones(x.shape[1])
        z = np.column_stack([(x - centre) / scale, np.ones(len(x))])
        w = np.zeros(z.shape[1])
        share = (y.sum() + 0.5) / (len(y) + 1)
        w[-1] = np.log(share / (1 - share))
        penalty = np.full(len(w), ridge)
        penalty[-1] = 1e-6
        if 0 < y.sum() < len(y):
            for _ in range(rounds):
                p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
                slope = z.T @ (y - p) - penalty * w
                curvature = (z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty)
                w = w + np.linalg.solve(curvature, slope)
        return cls(centre, scale, w)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -20, 20)
        return 1 / (1 + np.exp(-np.clip(z @ self.weights[:-1] + self.weights[-1], -30, 30)))
