"""Month and ZIP fixed effects for an unbalanced panel of log values.

Substituting the ZIP update into the month update makes each iteration linear in the month effects alone. The
coefficients are sums over ZIPs and form a month-by-month matrix whose size is independent of the ZIP count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from homestock.kernels.arrays import scatter_to_matrix, to_lists, to_matrix


def compute_month_sums(
    num_months: int, key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the row count, value sum, sum of ZIP means and overlap weights for each month observed in `cells`."""
    sums = np.zeros((num_months, num_months + 3))
    for batch in batches:
        values = scatter_to_matrix(batch["cells"], num_months)
        observed = (~np.isnan(values)).astype(float)
        overlaps = observed.T @ (observed / observed.sum(axis=1, keepdims=True))
        zip_mean_sums = np.nanmean(values, axis=1) @ observed
        sums += np.column_stack(
            [observed.sum(axis=0), np.nansum(values, axis=0), zip_mean_sums, overlaps]
        )
    positions = np.flatnonzero(sums[:, 0])
    key_cols = {
        "indicator_id": pa.repeat(key[0], len(positions)),
        "state": pa.repeat(key[1], len(positions)),
    }
    yield pa.record_batch(
        key_cols | {"position": positions, "sums": to_lists(sums[positions])}
    )


def compute_month_index(num_iterations: int, month_sums: pa.Table) -> pa.Table:
    """Fit a market's month effects from its summed `compute_month_sums` output and rebase to 100 in its first month."""
    month_sums = month_sums.sort_by("position")
    positions = np.asarray(month_sums["position"])
    sums = to_matrix(month_sums["sums"])
    zip_counts = sums[:, 0]
    totals = sums[:, 1]
    zip_mean_sums = sums[:, 2]
    overlaps = sums[:, 3 + positions]
    effects = totals / zip_counts
    for _ in range(num_iterations - 1):
        effects = (totals - zip_mean_sums + overlaps @ effects) / zip_counts
    key_cols = {
        name: pa.repeat(month_sums[name][0], len(positions))
        for name in ("indicator_id", "state")
    }
    index = 100 * np.exp(effects - effects[0])
    return pa.table(
        key_cols
        | {
            "position": positions,
            "zip_count": zip_counts.astype(np.int64),
            "index_value": index,
        }
    )
