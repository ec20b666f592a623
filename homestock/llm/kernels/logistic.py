"""Logistic regression for training sets that fit in the memory of a single process."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-7


def log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's log loss and its derivative with respect to the logit."""
    return (
        np.logaddexp(0, logits) - targets * logits,
        np.exp(-np.logaddexp(0, -logits)) - targets,
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS, stopping when the relative improvement is within `_TOLERANCE`.

    `objective` returns the function's value and gradient, and `params` is the starting point.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(params)
    while True:
        step = -_apply_inverse_hessian(gradient, list(history))
        while (trial := objective(params + step))[0] > value + 1e-4 * (step @ gradient):
            step /= 2
        if value - trial[0] <= _TOLERANCE * value:
            return params + step
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        vector = (
            vector + (alphas.pop() - grad_diff @ vector / (step @ grad_diff)) * step
        )
    return vector
