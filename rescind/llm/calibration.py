"""Turning a raw score into a probability."""

from __future__ import annotations

import numpy as np


def fit_logistic(x, y, weight, ridge: float = 1.0) -> tuple[float, float]:
    """Slope and offset of the label's probability, by Newton steps with a light ridge on the slope."""
    mean, spread = np.average(x, weights=weight), max(float(np.std(x)), 1e-6)
    features = np.stack([(x - mean) / spread, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (weight * (y - p)) - [ridge * beta[0], 0]
        curve = (features * (weight * p * (1 - p) + 1e-9)[:, None]).T @ features + np.diag([ridge, 1e-6])
        step = np.linalg.solve(curve, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta[0] / spread, beta[1] - beta[0] * mean / spread
