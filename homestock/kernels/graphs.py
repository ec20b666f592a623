"""Algorithms for graphs small enough to fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from homestock.kernels.arrays import lengths_to_offsets, rebatch, encode, concat_aranges


def contract(
    edges_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of (node, parent) edges so nodes point to the minimum node in their connected component."""
    for edges in rebatch(batches, edges_at_once):
        codes, node_ids = encode(
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
        )
        endpoints = codes.reshape(2, -1)
        root = np.arange(len(node_ids))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
        children = np.flatnonzero(root != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(children), "parent": node_ids.take(root[children])}
        )


class _BipartiteEdges:
    """Directed bipartite edges shared by all layers. A cell is the flat index `layer * num_vertices + vertex`."""

    def __init__(
        self, src: np.ndarray, dst: np.ndarray, num_src: int, num_dst: int
    ) -> None:
        self._heads = dst[np.argsort(src, kind="stable")]
        self._head_count = num_dst
        self._degrees = np.bincount(src, minlength=num_src)
        self._firsts = lengths_to_offsets(self._degrees)

    def carry(self, cells: np.ndarray, *messages: np.ndarray) -> tuple[np.ndarray, ...]:
        """Send messages along the out-edges of `cells`; return the destination cells and each message's sum there."""
        layers, src = np.divmod(cells, len(self._degrees))
        sender_idx = np.repeat(np.arange(len(cells)), self._degrees[src])
        dst = self._heads[
            self._firsts[src][sender_idx] + concat_aranges(self._degrees[src])
        ]
        dst_cells, inverse = np.unique(
            layers[sender_idx] * self._head_count + dst, return_inverse=True
        )
        return dst_cells, *(
            np.bincount(inverse, message[sender_idx]) for message in messages
        )


def propagate_means(
    layer_columns: Sequence[str], pools: pa.Table, seeds: pa.Table
) -> pa.Table:
    """Impute one zone breadth-first from `seeds`, across all layers at once. A step's cost scales with its frontier.

    `pools` has columns pool, node and `gives`, which is true if the node is a donor to the pool and false if it is a
    recipient. `seeds` holds the known values, with columns node, value and the `layer_columns` that identify a layer.
    """
    (node_codes, nodes), (pool_codes, pool_names) = encode(pools["node"]), encode(
        pools["pool"]
    )
    is_donor = np.asarray(pools["gives"])
    to_pools = _BipartiteEdges(
        node_codes[is_donor], pool_codes[is_donor], len(nodes), len(pool_names)
    )
    from_pools = _BipartiteEdges(
        pool_codes[~is_donor], node_codes[~is_donor], len(pool_names), len(nodes)
    )

    layer_codes = np.stack([encode(seeds[name])[0] for name in layer_columns], axis=1)
    _, first_rows, layers = np.unique(
        layer_codes, axis=0, return_index=True, return_inverse=True
    )
    values = np.zeros(len(first_rows) * len(nodes))
    steps = np.full(len(values), -1, np.int32)
    donor_counts = np.zeros(len(values), np.int64)
    frontier = layers.ravel() * len(nodes) + encode(seeds["node"], nodes)[0]
    step = 0
    values[frontier], steps[frontier] = np.asarray(seeds["value"]), step
    while len(frontier):
        reached, totals, counts = from_pools.carry(
            *to_pools.carry(frontier, values[frontier], np.ones(len(frontier)))
        )
        is_new = steps[reached] < 0
        frontier, step = reached[is_new], step + 1
        values[frontier], steps[frontier], donor_counts[frontier] = (
            totals[is_new] / counts[is_new],
            step,
            counts[is_new],
        )

    imputed = np.flatnonzero(steps > 0)
    layers, imputed_nodes = np.divmod(imputed, len(nodes))
    layer_keys = {name: seeds[name].take(first_rows[layers]) for name in layer_columns}
    result_cols = {
        "value": values[imputed],
        "step": steps[imputed],
        "donors": donor_counts[imputed],
    }
    return pa.table(layer_keys | {"node": nodes.take(imputed_nodes)} | result_cols)
