"""Accelerated fixed-point iteration. Each step is a full pass over the data, so fewer steps mean a faster fit."""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np

# Safety limit, far above what any fit needs. A fit that does not converge stops here and logs a warning.
MAX_ITERATIONS = 1_000

log = logging.getLogger(__name__)


def warn_not_converged(description: str) -> None:
    """Log a warning that a fit did not converge within `MAX_ITERATIONS`."""
    log.warning("%s had not converged after %d steps", description, MAX_ITERATIONS)


def find_fixed_point(
    step_fn: Callable[[np.ndarray], np.ndarray], point: np.ndarray, tolerance: float
) -> np.ndarray:
    """Apply `step_fn` until no coordinate changes by more than `tolerance`.

    Uses SQUAREM extrapolation after every two steps to accelerate the slow convergence of EM algorithms
    (Varadhan and Roland, "Simple and Globally Convergent Methods for Accelerating any EM Algorithm", 2008).
    """
    max_step_size = 1.0
    for _ in range(MAX_ITERATIONS // 3):
        first_iterate = step_fn(point)
        if np.abs(residual := first_iterate - point).max() <= tolerance:
            return first_iterate
        second_iterate = step_fn(first_iterate)
        curvature = second_iterate - first_iterate - residual
        step_size = np.clip(
            np.linalg.norm(residual) / max(np.linalg.norm(curvature), 1e-300),
            1,
            max_step_size,
        )
        extrapolated = point + 2 * step_size * residual + step_size**2 * curvature
        point = step_fn(extrapolated)
        if np.linalg.norm(point - extrapolated) <= 10 * np.linalg.norm(residual):
            max_step_size = max(max_step_size, 2 * step_size)
        else:
            point = second_iterate
            max_step_size = max(1, step_size / 4)
    warn_not_converged("a fixed point")
    return point
