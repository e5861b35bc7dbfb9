"""Logistic regression on the driver, for bounded samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class LogisticModel:
    """Weights over standardised inputs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, inputs, labels, weights, penalty: float = 1e-3, steps: int = 30) -> LogisticModel:
        """Newton's method with an L2 penalty; ``weights`` count each row."""
        x, y, w = np.asarray(inputs, float), np.asarray(labels, float), np.asarray(weights, float)
        w = w / w.sum()
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        x = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        beta, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
        for _ in range(steps):
            p = sigmoid(x @ beta)
            slope = x.T @ (w * (p - y)) + ridge @ beta
            step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + ridge, slope)
            beta -= step * min(1, 5 / (np.abs(step).max() + 1e-12))
        return cls(mean, scale, beta)

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid((inputs - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1])
