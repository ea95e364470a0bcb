"""A small logistic regression, fitted by Newton's method on a bounded sample."""

from __future__ import annotations

import numpy as np


def logit(p):
    return np.log(p) - np.log1p(-p)


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, l2: float = 1.0, unchanged: np.ndarray | None = None, weight: float = 0.0
) -> np.ndarray:
    """Weights for ``x`` (last entry: the intercept) that predict ``y``.

    ``unchanged`` holds feature differences that should not move the score:
    ``weight`` times their squared effect on the log-odds is added to the
    loss. Without rows of both classes the weights are zero and the intercept
    is the smoothed rate.
    """
    rate = (y.sum() + 0.5) / (len(y) + 1)
    w = np.zeros(x.shape[1] + 1)
    w[-1] = logit(rate)
    if len(y) == 0 or y.min() == y.max():
        return w
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    ridge = np.full(len(w), l2)
    ridge[-1] = 1e-6
    penalty = np.diag(ridge)
    if unchanged is not None and len(unchanged):
        penalty[:-1, :-1] += weight * (unchanged.T @ unchanged)
    for _ in range(30):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + penalty @ w
        hessian = (x * (p * (1 - p))[:, None].astype(x.dtype)).T @ x + penalty
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-5:
            break
    return w
