"""Kernels for integer vectors: matrix conversion, exact inner products, and per-group top-k selection."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from homestock.kernels.arrays import ArrowColumn, concat_aranges
from homestock.llm.kernels.text import find_run_starts

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def to_padded_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Stack the vectors as the rows of a matrix with at least one column, zero-padding shorter vectors."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix


def fitted(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad the matrix to `width` columns, preserving inner products with vectors of that width."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.linalg.norm(matrix.astype(float), axis=-1)


def inner_products(
    left: np.ndarray, right: np.ndarray, upper_bound: float
) -> np.ndarray:
    """Return exact row-wise inner products, assumed not to exceed `upper_bound`. Raise on int64 overflow."""
    if upper_bound >= 2.0**62 and np.any(
        abs(np.einsum("...d,...d", left.astype(float), right.astype(float))) >= 2.0**63
    ):
        raise OverflowError(
            "an inner product does not fit 64 bits; use a smaller scale"
        )
    return np.einsum("...d,...d", left, right)


class TopKAccumulator:
    """Track the `count` highest scores seen so far in each group (ranking). Ties go to the smaller id."""

    def __init__(self, num_groups: int, count: int) -> None:
        self._count = count
        self.rankings = self.ids = self.scores = np.empty(0, np.int64)
        # Minimum score a candidate needs to enter each group's top k.
        self.floors = np.full(num_groups, LOWEST)

    def offer(
        self, candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> None:
        """Merge batches of (group_ids, ids, scores) arrays into the current top k."""
        group_ids, ids, scores = map(
            np.concatenate,
            zip((self.rankings, self.ids, self.scores), *candidates, strict=True),
        )
        top_indices, ranks = top_k_indices(group_ids, ids, scores, self._count)
        self.rankings, self.ids, self.scores = (
            group_ids[top_indices],
            ids[top_indices],
            scores[top_indices],
        )
        is_kth = ranks == self._count - 1
        self.floors[self.rankings[is_kth]] = self.scores[is_kth]


def top_k_indices(
    group_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the top `count` rows in each group and their zero-based ranks."""
    order = np.lexsort((ids, ~scores, group_ids))
    ranks = concat_aranges(
        np.diff(find_run_starts(group_ids[order]), append=len(order))
    )
    return order[ranks < count], ranks[ranks < count]
