"""Bit-sliced index arithmetic (O'Neil and Quass, 1997; Rinfret, O'Neil and O'Neil, 2001).

A numeric column is stored as a stack of bitmaps (slices), least significant first. Each word of a bitmap holds one bit
for 64 rows, so one machine instruction adds or compares that bit for all 64. The first array axis indexes slices, the
last indexes words, and any axes in between index additional columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from homestock.kernels.arrays import rebatch
from homestock.llm.kernels.text import Batches
from homestock.llm.kernels.vectors import (
    TopKAccumulator,
    top_k_indices,
    fitted,
    inner_products,
    row_norms,
    to_padded_matrix,
)

# Queries are chunked so that one bitmap for the whole chunk has about this many words and fits in the CPU cache.
_WORDS_PER_CHUNK = 1024
_COMPONENTS_PER_CHUNK = 1 << 20


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view("<u8")


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays with a ripple-carry adder. The result has one more slice than the wider operand."""
    wider, narrower = (left, right) if len(left) >= len(right) else (right, left)
    sums = np.empty((len(wider) + 1, *wider.shape[1:]), np.uint64)
    carry, scratch = sums[-1], np.empty_like(sums[-1])
    carry[...] = 0
    for a, b, sum_slice in zip(wider, narrower, sums, strict=False):
        np.bitwise_xor(np.bitwise_xor(a, b, out=scratch), carry, out=sum_slice)
        carry &= scratch
        carry |= np.bitwise_and(a, b, out=scratch)
    for a, sum_slice in zip(
        wider[len(narrower) :], sums[len(narrower) :], strict=False
    ):
        np.bitwise_xor(a, carry, out=sum_slice)
        carry &= a
    return sums


def tree_sum(terms: np.ndarray) -> np.ndarray:
    """Sum over the second axis using a pairwise tree reduction."""
    unpaired_terms = []
    while (count := terms.shape[1]) > 1:
        unpaired_terms += [terms[:, -1]] * (count % 2)
        terms = add(terms[:, : count // 2], terms[:, count // 2 : count - count % 2])
    total = terms[:, 0]
    for term in unpaired_terms:
        total = _trim_zero_slices(add(total, term))
    return total


def _trim_zero_slices(slices: np.ndarray) -> np.ndarray:
    return (
        slices
        if len(slices) == 1 or slices[-1].any()
        else _trim_zero_slices(slices[:-1])
    )


def weighted_sums(operands: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute every row's weighted attribute sum for each query, up to a constant, with shape (slice, query, word).

    `weights` has one row per query. `operands` holds the attributes, then their complements, then a zero column. A
    negative weight selects the complement, which differs from the negated attribute only by a constant. For each weight
    bit, the attributes whose weight has that bit set are summed.
    """
    num_attributes = weights.shape[1]
    operand_indices = np.arange(num_attributes) + num_attributes * (weights < 0)
    magnitudes = abs(weights)
    total = np.zeros((1, len(weights), operands.shape[-1]), np.uint64)
    for bit in reversed(range(int(magnitudes.max()).bit_length())):
        has_bit = (magnitudes >> bit) & 1
        total = np.concatenate([np.zeros_like(total[:1]), total])
        if num_terms := has_bit.sum(axis=1).max():
            selected = np.sort(
                np.where(has_bit, operand_indices, 2 * num_attributes), axis=1
            )[:, :num_terms]
            total = _trim_zero_slices(
                add(total, tree_sum(operands.take(selected.T, axis=1)))
            )
    return total


def kth_highest(sums: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th highest sum among each query's eligible rows, or 0 if it has fewer than k.

    Slices are scanned from the most significant down. At each step, a row is known to be above that sum, is still tied
    with it, or is eliminated.
    """
    tied = eligible
    remaining = np.full(len(eligible), k)
    kth_sums = np.zeros(len(eligible), np.int64)
    for bit_slice in sums[::-1]:
        ones = tied & bit_slice
        counts = np.bitwise_count(ones).sum(axis=1, dtype=np.int64)
        has_enough = counts >= remaining
        tied = np.where(has_enough[:, None], ones, tied ^ ones)
        remaining = remaining - counts * ~has_enough
        kth_sums = 2 * kth_sums + has_enough
    return kth_sums


def at_least_bitmap(sums: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return each query's bitmap of rows with a sum >= its threshold. Thresholds must fit in `len(sums)` bits."""
    bitmap = ~np.zeros_like(sums[0])
    for bit, bit_slice in enumerate(sums):
        bitmap = np.where(
            (thresholds[:, None] >> bit) & 1, bitmap & bit_slice, bitmap | bit_slice
        )
    return bitmap


class IndexBlock(NamedTuple):
    """A block of indexed rows: their ids, exact vectors and high-order bit slices, shaped (slice, attribute, word).

    The slices store each attribute as an offset from its minimum in the block, without the lowest `dropped_bits` bits.
    """

    ids: np.ndarray
    vectors: np.ndarray
    slices: np.ndarray
    dropped_bits: int

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, most_slices: int) -> IndexBlock:
        """Build an index block from the rows of a matrix."""
        offsets = (vectors - vectors.min(axis=0)).astype(np.uint64).T
        bit_width = max(int(offsets.max()).bit_length(), 1)
        dropped_bits = max(bit_width - most_slices, 0)
        slices = [
            pack_bitmaps(((offsets >> bit) & 1).astype(bool))
            for bit in range(dropped_bits, bit_width)
        ]
        return cls(ids, vectors, np.stack(slices), dropped_bits)

    def to_row(self) -> pa.RecordBatch:
        """Serialize the block to a single row, storing the vectors in the narrowest dtype that fits."""
        dtype = np.min_scalar_type(
            min(self.vectors.min(), ~self.vectors.max())
        ).newbyteorder("<")
        arrays = {
            "ids": self.ids.astype("<i8"),
            "vectors": self.vectors.astype(dtype),
            "slices": self.slices,
        }
        metadata = {
            "width": self.vectors.shape[1],
            "component_bytes": dtype.itemsize,
            "dropped_bits": self.dropped_bits,
        }
        return pa.RecordBatch.from_pylist(
            [{name: array.tobytes() for name, array in arrays.items()} | metadata]
        )

    @classmethod
    def from_row(cls, row: dict) -> IndexBlock:
        """Deserialize a block written by `to_row`."""
        ids = np.frombuffer(row["ids"], "<i8")
        width = row["width"]
        vectors = np.frombuffer(row["vectors"], f"<i{row['component_bytes']}").reshape(
            -1, width
        )
        slices = np.frombuffer(row["slices"], "<u8").reshape(
            -1, width, -(-len(ids) // 64)
        )
        return cls(ids, vectors.astype(np.int64), slices, row["dropped_bits"])

    def contenders(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        k: int,
        weight_bits: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, row) index pairs for each query's top `k` in this block, using only bitmap arithmetic.

        A row is a candidate if its bit-sliced sum is at least the k-th highest, or falls short of it by no more than
        the error introduced by truncating the attributes and weights.
        """
        operands = np.concatenate(
            [self.slices, ~self.slices, np.zeros_like(self.slices[:, :1])], axis=1
        )
        shifts = np.maximum(
            np.frexp(abs(queries.astype(float)).max(axis=1))[1] - weight_bits, 0
        )
        weights = queries >> shifts[:, None]
        error_bounds = (shifts > 0) * (queries.shape[1] << len(self.slices))
        error_bounds += np.ceil(
            abs(weights).sum(axis=1) * (1 - 0.5**self.dropped_bits)
        ).astype(np.int64)
        chunk_size = max(
            _WORDS_PER_CHUNK * 64 // (operands.shape[-1] * max(queries.shape[1], 64)), 1
        )
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            sums = weighted_sums(operands, weights[chunk])
            is_eligible = (
                True if excluded_ids is None else excluded_ids[chunk, None] != self.ids
            )
            eligible = pack_bitmaps(
                np.broadcast_to(is_eligible, (sums.shape[1], len(self.ids)))
            )
            candidates = eligible & at_least_bitmap(
                sums,
                np.maximum(kth_highest(sums, eligible, k) - error_bounds[chunk], 0),
            )
            query_indices, row_indices = np.nonzero(
                np.unpackbits(
                    candidates.view(np.uint8), axis=1, bitorder="little"
                ).view(bool)
            )
            yield start + query_indices, row_indices


def index_rows(block_rows: int, most_slices: int, batches: Batches) -> Batches:
    """Convert a partition's (id, vector) rows into serialized index blocks."""
    for batch in rebatch(batches, block_rows):
        yield IndexBlock.of(
            batch["id"].to_numpy(), to_padded_matrix(batch["vector"]), most_slices
        ).to_row()


def search(
    k: int, weight_bits: int, skip_own: bool, wave: Broadcast, batches: Batches
) -> Batches:
    """Yield the top `k` rows in a partition's index blocks for each query in the wave, with exact scores."""
    queries = wave.value
    query_matrix = to_padded_matrix(queries["vector"])
    excluded_ids = queries["id"].to_numpy() if skip_own else None
    top_k = TopKAccumulator(len(queries), k)
    for row in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        block = IndexBlock.from_row(row)
        partial_results = []
        query_vectors = fitted(query_matrix, block.vectors.shape[1])
        max_abs_score, chunk_size = row_norms(query_vectors).max() * row_norms(
            block.vectors
        ).max(), max(_COMPONENTS_PER_CHUNK // query_vectors.shape[1], 1)
        for pairs in block.contenders(query_vectors, excluded_ids, k, weight_bits):
            for start in range(0, len(pairs[0]), chunk_size):
                query_indices, row_indices = (
                    indices[start : start + chunk_size] for indices in pairs
                )
                scored = (
                    query_indices,
                    block.ids[row_indices],
                    inner_products(
                        query_vectors[query_indices],
                        block.vectors[row_indices],
                        max_abs_score,
                    ),
                )
                top_indices, _ = top_k_indices(*scored, k)
                partial_results.append(tuple(column[top_indices] for column in scored))
        top_k.offer(partial_results)
    columns = {
        "key": queries["key"].take(top_k.rankings),
        "id": top_k.ids,
        "score": top_k.scores,
    }
    yield from pa.table(columns).to_batches()
