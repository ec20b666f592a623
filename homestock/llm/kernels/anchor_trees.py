"""Minimum spanning trees over anchors, and a top-k search within score windows that uses them for pruning.

For anchors a and b and any candidate c, |a.c - b.c| <= |a - b| |c|. Bounds on a candidate's score at one anchor
therefore give bounds at an adjacent anchor, and shorter edges give tighter bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from homestock.kernels.arrays import lengths_to_offsets, rebatch
from homestock.llm.kernels.text import Batches
from homestock.llm.kernels.vectors import (
    TopKAccumulator,
    fitted,
    inner_products,
    row_norms,
    to_padded_matrix,
)

# Edge lengths are padded by this fraction of the anchors' norms, which far exceeds any rounding error in a bound.
_ROUNDING_TOLERANCE = 1e-9


def span(anchors: pa.Table) -> pa.Table:
    """Build the anchors' minimum spanning tree with Prim's algorithm and return them in depth-first order.

    Adds the columns `step` (index in that order), `parent` (the parent's step) and `edge` (distance to the parent).
    The root is the anchor with the smallest norm. Its parent, -1, is the origin, where every score is known to be 0.
    """
    anchors = anchors.sort_by("id")
    points = to_padded_matrix(anchors["vector"]).astype(float)
    parents = np.full(len(points), -1)
    edge_lengths = np.full(len(points), np.inf)
    is_unvisited = np.ones(len(points), bool)
    edge_lengths[row_norms(points).argmin()] = row_norms(points).min()
    children = {node: [] for node in range(-1, len(points))}
    for _ in points:
        nearest = int(np.where(is_unvisited, edge_lengths, np.inf).argmin())
        is_unvisited[nearest] = False
        children[parents[nearest]].append(nearest)
        distances = row_norms(points - points[nearest])
        is_closer = is_unvisited & (distances < edge_lengths)
        parents[is_closer], edge_lengths[is_closer] = nearest, distances[is_closer]
    order, stack = [], children[-1]
    while stack:
        order.append(stack.pop())
        stack += children[order[-1]]
    steps = np.append(np.argsort(order), -1)
    edge_lengths += _ROUNDING_TOLERANCE * (
        row_norms(points) + row_norms(points[parents])
    )
    for name, values in {
        "step": steps[:-1],
        "parent": steps[parents],
        "edge": edge_lengths,
    }.items():
        anchors = anchors.append_column(name, pa.array(values))
    return anchors.take(order)


class AnchorForest:
    """Spanning trees for a wave of anchors, with the running top-k rows in each of the `windows` (positive, low, high).

    If `same_label` is true, an anchor's candidates are the other rows with its label. Otherwise they are the rows with
    a different label.
    """

    def __init__(self, anchors: pa.Table, count: int, same_label: bool) -> None:
        self.anchors = anchors = anchors.sort_by(
            [("tree", "ascending"), ("step", "ascending")]
        )
        self.windows = pc.list_flatten(anchors["windows"]).combine_chunks()
        self.leaders = TopKAccumulator(len(self.windows), count)
        self.window_bounds = lengths_to_offsets(
            np.asarray(pc.list_value_length(anchors["windows"]))
        )
        self.rescored = 0
        self._count = count
        self._same_label = same_label
        self._vectors = to_padded_matrix(anchors["vector"])
        self._ids, self._labels, self._edges = (
            anchors[name].to_numpy() for name in ("id", "label", "edge")
        )
        steps = anchors["step"].to_numpy()
        parents = anchors["parent"].to_numpy()
        self._parents = np.where(
            parents < 0, -1, np.arange(len(steps)) - steps + parents
        ).tolist()
        self._last_child = {
            parent: anchor for anchor, parent in enumerate(self._parents)
        }

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Update the top-k with a block of candidates, scoring only those whose bounds overlap an anchor's window."""
        anchor_vectors = fitted(self._vectors, vectors.shape[1])
        norms = row_norms(vectors)
        max_abs_score = row_norms(anchor_vectors).max() * norms.max()
        # Once a window has k results, scores below its current k-th best can be pruned.
        lows = np.maximum(self.windows.field("low").to_numpy(), self.leaders.floors)
        highs = self.windows.field("high").to_numpy()
        score_bounds = {-1: (np.zeros(len(ids)), np.zeros(len(ids)))}
        partial_results = []
        for anchor, parent in enumerate(self._parents):
            centers, radii = (
                score_bounds.pop(parent)
                if self._last_child[parent] == anchor
                else score_bounds[parent]
            )
            radii = radii + self._edges[anchor] * norms
            window_indices = np.arange(*self.window_bounds[anchor : anchor + 2])
            overlaps = (
                (centers + radii >= lows[window_indices, None])
                & (centers - radii <= highs[window_indices, None])
            ).any(axis=0)
            rows = np.flatnonzero(overlaps & self._candidates(anchor, ids, labels))
            scores = inner_products(
                vectors.take(rows, axis=0), anchor_vectors[anchor], max_abs_score
            )
            self.rescored += len(rows)
            partial_results += self._best(
                window_indices, lows, highs, ids[rows], scores
            )
            if anchor in self._last_child:
                centers = centers.copy()
                centers[rows], radii[rows] = scores, 0
                score_bounds[anchor] = centers, radii
        self.leaders.offer(partial_results)

    def _candidates(
        self, anchor: int, ids: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        if self._same_label:
            return (labels == self._labels[anchor]) & (ids != self._ids[anchor])
        return labels != self._labels[anchor]

    def _best(
        self,
        window_indices: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for window in window_indices:
            selected = np.flatnonzero(
                (scores >= lows[window]) & (scores <= highs[window])
            )
            if len(selected) > self._count:
                selected = selected[
                    scores[selected]
                    >= np.partition(scores[selected], -self._count)[-self._count]
                ]
                selected = selected[
                    np.lexsort((ids[selected], ~scores[selected]))[: self._count]
                ]
            yield np.full(len(selected), window), ids[selected], scores[selected]


def search(
    count: int, same_label: bool, block_rows: int, wave: Broadcast, batches: Batches
) -> Batches:
    """Yield the partition's top `count` rows (id, label, vector) for each score window of each anchor in the wave."""
    forest = AnchorForest(wave.value, count, same_label)
    for block in rebatch(batches, block_rows):
        forest.meet(
            block["id"].to_numpy(),
            block["label"].to_numpy(),
            to_padded_matrix(block["vector"]),
        )
    top_k = forest.leaders
    columns = {
        "key": forest.anchors["key"].take(
            np.searchsorted(forest.window_bounds, top_k.rankings, "right") - 1
        ),
        "positive": forest.windows.field("positive").take(top_k.rankings),
        "id": top_k.ids,
        "score": top_k.scores,
    }
    yield from pa.table(columns).to_batches()
