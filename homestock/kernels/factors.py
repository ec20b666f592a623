"""Alternating least squares for log value = month level + region level + region factors . month factors.

`patterns` holds the month parameters, one row per month: the level followed by the factors. Region parameters
are never stored; they are refitted from each region's `cells` on demand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from homestock.kernels.arrays import scatter_to_matrix, to_lists

# Region factors are normalised to unit variance, so their L2 penalty equals the assumed noise variance.
_FACTOR_PENALTY = 0.0002
_STEP_PENALTY = 0.001
_OUTLIER_SCALE = 0.05
_MAX_DEVIATION = 1.0
_IRLS_ITERATIONS = 4


def init_patterns(num_months: int, rank: int) -> np.ndarray:
    """Return smooth, deterministic initial patterns: cosines of increasing frequency and decreasing amplitude."""
    frequencies = np.arange(1, rank + 1)
    angles = np.outer(np.arange(num_months) + 0.5, frequencies) * np.pi / num_months
    return np.column_stack([np.zeros(num_months), 0.1 * np.cos(angles) / frequencies])


def _rowwise_outer_product(matrix: np.ndarray) -> np.ndarray:
    return (matrix[:, :, None] * matrix[:, None, :]).reshape(len(matrix), -1)


def _fit_regions(
    values: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each region's level and factors, plus IRLS weights that downweight outliers such as tenfold errors."""
    observed = ~np.isnan(values)
    design = np.column_stack([np.ones(len(patterns)), patterns[:, 1:]])
    num_params = design.shape[1]
    penalty = np.diag([0.0] + [_FACTOR_PENALTY] * (num_params - 1))
    deviations = values - patterns[:, 0]
    # A short series could overfit an outlier, so observations far from its median start with zero weight.
    distances = np.abs(
        deviations
        - np.nanquantile(deviations, 0.5, axis=1, keepdims=True, method="lower")
    )
    targets = np.nan_to_num(deviations)
    weights = (distances < _MAX_DEVIATION).astype(float)
    for _ in range(_IRLS_ITERATIONS):
        gram = (weights @ _rowwise_outer_product(design)).reshape(
            -1, num_params, num_params
        ) + penalty
        region_params = np.linalg.solve(
            gram, ((weights * targets) @ design)[:, :, None]
        )[:, :, 0]
        weights = observed / (
            1 + ((targets - region_params @ design.T) / _OUTLIER_SCALE) ** 2
        )
    return region_params, weights


def month_equations(patterns: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Compute this batch's contribution to each month's Gram matrix, right-hand side and robust loss."""
    values = scatter_to_matrix(batch["cells"], len(patterns), "training")
    region_params, weights = _fit_regions(values, patterns)
    design = np.column_stack([np.ones(len(region_params)), region_params[:, 1:]])
    targets = np.nan_to_num(values - region_params[:, :1])
    loss = -np.log(np.where(weights > 0, weights, 1)).sum(axis=0)
    return np.column_stack(
        [
            weights.T @ _rowwise_outer_product(design),
            (weights * targets).T @ design,
            loss,
        ]
    )


def update_patterns(patterns: np.ndarray, equations: np.ndarray) -> np.ndarray:
    """Solve the summed `month_equations` for new patterns. Months with few regions stay near their previous values."""
    dim = patterns.shape[1]
    gram = equations[:, : dim**2].reshape(-1, dim, dim)
    rhs = equations[:, dim**2 : -1]
    solution = np.linalg.solve(
        gram + _STEP_PENALTY * np.eye(dim), (rhs + _STEP_PENALTY * patterns)[:, :, None]
    )
    # Rescale so that region factors have zero mean and unit variance, leaving the fitted series unchanged.
    moments = gram.sum(axis=0) + np.eye(dim)
    return solution[:, :, 0] @ np.linalg.cholesky(moments / moments[0, 0])


def reconstruct(
    patterns: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each region's `actual` and `predicted` values for every month."""
    for batch in batches:
        region_params, _ = _fit_regions(
            scatter_to_matrix(batch["cells"], len(patterns), "training"), patterns
        )
        predicted = np.exp(
            patterns[:, 0]
            + region_params[:, :1]
            + region_params[:, 1:] @ patterns[:, 1:].T
        )
        actual = to_lists(scatter_to_matrix(batch["cells"], len(patterns)))
        yield pa.record_batch(
            {
                "region_id": batch["region_id"],
                "actual": actual,
                "predicted": to_lists(predicted),
            }
        )
