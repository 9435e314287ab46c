"""An independent Newton solver for the penalised logistic-regression objective.

    mean(log(1 + exp(m)) - y * m) + r / 2 * sum_j (s_j * w_j)^2,  m = b + w.x

Used only by tests, on feature matrices small enough to hold in memory.
"""

from __future__ import annotations

import numpy as np


def solve(X: np.ndarray, y: np.ndarray, r: float, iters: int = 100) -> tuple[float, np.ndarray]:
    n, d = X.shape
    s = X.std(axis=0, ddof=1)
    A = np.hstack([np.ones((n, 1)), X])
    pen = np.concatenate([[0.0], r * s**2])
    theta = np.zeros(d + 1)
    for _ in range(iters):
        m = A @ theta
        p = 1.0 / (1.0 + np.exp(-m))
        g = A.T @ (p - y) / n + pen * theta
        H = (A * (p * (1 - p))[:, None]).T @ A / n + np.diag(pen)
        H[np.diag_indices_from(H)] += 1e-12
        step = np.linalg.solve(H, g)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return float(theta[0]), theta[1:]
