"""Random-projection forest kernels: spatial ordering of points and nearest-neighbour search in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from homestock.kernels.arrays import rebatch, to_matrix

_BITS_PER_AXIS = 32


def _random_rotation(seed: int, dimensions: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )[0]


def locate(
    trees: int, radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each (id, vector) once per `tree`, with its Z-order key in that tree's rotated axes as `place`."""
    for batch in batches:
        points = to_matrix(batch["vector"])
        for tree in range(trees):
            shift = np.random.default_rng(tree).uniform(1 / 3, 2 / 3, points.shape[1])
            scaled = (
                points @ _random_rotation(tree, points.shape[1]) / (3 * radius) + shift
            ) * 2.0**_BITS_PER_AXIS
            bits = np.unpackbits(scaled.astype(">u4").view(np.uint8), axis=1).reshape(
                len(points), -1, _BITS_PER_AXIS
            )
            z_order_keys = np.packbits(
                bits.transpose(0, 2, 1).reshape(len(points), -1), axis=1
            )
            tree_batch = batch.append_column("tree", pa.repeat(tree, len(batch)))
            yield tree_batch.append_column(
                "place", pa.array(map(bytes, z_order_keys), pa.binary())
            )


def leaves(
    points: np.ndarray, indices: np.ndarray, leaf_size: int
) -> Iterator[np.ndarray]:
    """Recursively split `indices` at the median of the highest-variance axis into leaves of at most `leaf_size`."""
    if len(indices) <= leaf_size:
        yield indices
        return
    subset, mid = points[indices], len(indices) // 2
    order = np.argpartition(subset[:, subset.var(axis=0).argmax()], mid)
    for side in (order[:mid], order[mid:]):
        yield from leaves(points, indices[side], leaf_size)


def search(
    wanted: int, leaf_size: int, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each point's `wanted` nearest neighbours within its leaf, and the candidate count as `compared`.

    The input must be sorted by `tree` and `place`.
    """
    for block in rebatch(batches, block_size):
        points = to_matrix(block["vector"])
        tree_ids = np.asarray(block["tree"])
        ids = block["id"].combine_chunks()
        for tree in np.unique(tree_ids):
            for leaf in leaves(
                points @ _random_rotation(tree, points.shape[1]),
                np.flatnonzero(tree_ids == tree),
                leaf_size,
            ):
                centred = points[leaf] - points[leaf].mean(axis=0)
                k = min(wanted, len(leaf))
                distance_proxy = (centred**2).sum(axis=1) / 2 - centred @ centred.T
                nearest = leaf[np.argpartition(distance_proxy, k - 1, axis=1)[:, :k]]
                distances = np.linalg.norm(
                    points[nearest] - points[leaf, None], axis=2
                ).ravel()
                neighbours = pa.record_batch(
                    {"distance": distances, "neighbour": ids.take(nearest.ravel())}
                )
                top_k = pa.ListArray.from_arrays(
                    np.arange(len(leaf) + 1) * k, neighbours.to_struct_array()
                )
                yield pa.record_batch(
                    {
                        "id": ids.take(leaf),
                        "found": top_k,
                        "compared": np.full(len(leaf), len(leaf)),
                    }
                )
