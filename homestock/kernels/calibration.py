"""Iterative proportional fitting (raking) of the ZIPs in a single county."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from homestock.kernels.arrays import to_lists, to_matrix


def rake(num_iterations: int, table: pa.Table) -> pa.Table:
    """Alternately scale `counts` to the target column shares in `mix` and to the original row totals."""
    counts = to_matrix(table["counts"]).copy()
    row_totals = counts.sum(axis=1, keepdims=True)
    column_targets = to_matrix(table["mix"][:1])[0] * row_totals.sum()
    for _ in range(num_iterations):
        column_sums = counts.sum(axis=0)
        counts *= np.divide(
            column_targets,
            column_sums,
            out=np.ones_like(column_sums),
            where=column_sums > 0,
        )
        counts *= row_totals / counts.sum(axis=1, keepdims=True)
    return table.drop_columns(["counts", "mix"]).append_column(
        "counts", to_lists(counts)
    )
