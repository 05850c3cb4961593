"""Linear models small enough to fit in memory, trained with numpy."""

from __future__ import annotations

import numpy as np


def _descend(x: np.ndarray, slope, penalty: float, steps: int, curvature: float) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on a smooth loss of ``x @ w + b``.

    ``slope`` gives the loss's derivative for each margin; ``curvature`` bounds
    its second derivative, averaged over the rows.
    """
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest eigenvalue sets the step
        probe = x.T @ (x @ (probe / np.linalg.norm(probe)))
    step = 1 / (curvature * np.linalg.norm(probe) + penalty)
    shrink = np.full(x.shape[1], penalty, np.float32)
    shrink[-1] = 0
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        pull = x.T @ slope(x @ ahead).astype(np.float32) + shrink * ahead
        new = ahead - np.float32(step) * pull
        ahead = new + np.float32(i / (i + 3)) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def fit_logistic(
    x: np.ndarray, share: np.ndarray, penalty: float = 1e-4, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression; ``share`` may lie between 0 and 1."""
    n = len(x)
    return _descend(
        x, lambda margin: (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - share) / n, penalty, steps, 0.25 / n
    )


def fit_svm(
    x: np.ndarray, sign: np.ndarray, weight: np.ndarray, penalty: float = 1e-4, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss; both classes count alike."""
    weight = weight.astype(float)
    for side in (-1, 1):
        weight[sign == side] /= 2 * weight[sign == side].sum()
    return _descend(
        x, lambda margin: -2 * weight * sign * np.maximum(0, 1 - sign * margin), penalty, steps, 2 * weight.max()
    )
