"""Vectorized string lookup and memoization."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext

from homestock.llm.kernels.text import MEGABYTE, hash_strings

CACHE_BYTES = 32 * MEGABYTE


class WorkerSingleton:
    """An object built once per Python worker from broadcast arguments and reused across tasks."""

    def __init__(
        self, context: SparkContext, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = context.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class StringIndex:
    """An append-only index of distinct strings. Lookups search by hash and verify the match by string equality."""

    def __init__(self, strings: pa.Array) -> None:
        self.strings = strings[:0]
        self._hashes = np.empty(0, np.uint64)
        self._positions = np.empty(0, np.int32)
        self.extend(strings)

    def extend(self, strings: pa.Array) -> None:
        """Append strings, which must not already be indexed. This copies the entire index."""
        hashes = hash_strings(strings)
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._positions = np.insert(
            self._positions, insert_positions, order + len(self.strings)
        )
        self.strings = pa.concat_arrays([self.strings, strings])

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the position of each string, or -1 if it is not indexed."""
        positions = np.full(len(strings), -1)
        if not len(self.strings):
            return positions
        # Look up the hashes in ascending order so that most of each binary search hits the CPU cache.
        order = np.argsort(hashes := hash_strings(strings))
        positions[order] = self._positions.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        return np.where(pc.equal(self.strings.take(positions), strings), positions, -1)


class MemoizedFunction:
    """Cache an expensive vectorized string function so that it only runs on cache misses.

    New entries are buffered until they reach an eighth of the cached keys' size, because every insert copies the whole
    cache. A full cache evicts its newer half, since frequent strings tend to be seen early.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._compute = func
        self._most_bytes = max_bytes
        self._index = self._results = None
        self._waiting: list[tuple[pa.Array, pa.Array]] = []

    def __call__(self, strings: pa.Array) -> pa.Array:
        """Return the result for each string. The strings must be distinct."""
        if self._index is None:
            self._index, self._results = StringIndex(strings), self._compute(strings)
            return self._results
        if self._index.strings.nbytes + self._results.nbytes > self._most_bytes:
            half = len(self._results) // 2
            self._index, self._results = (
                StringIndex(self._index.strings[:half]),
                self._results[:half],
            )
        positions = self._index.find(strings)
        is_miss = positions < 0
        cached = self._results.take(positions[~is_miss])
        if not len(misses := strings.filter(is_miss)):
            return cached
        self._remember(misses, computed := self._compute(misses))
        positions[~is_miss], positions[is_miss] = np.arange(len(cached)), np.arange(
            len(cached), len(strings)
        )
        return pa.concat_arrays([cached, computed]).take(positions)

    def _remember(self, strings: pa.Array, results: pa.Array) -> None:
        self._waiting.append((strings, results))
        if (
            8 * sum(pending.nbytes for pending, _ in self._waiting)
            >= self._index.strings.nbytes
        ):
            strings, results = map(pa.concat_arrays, zip(*self._waiting, strict=True))
            _, unique_indices = np.unique(
                pc.dictionary_encode(strings).indices, return_index=True
            )
            self._results, self._waiting = (
                pa.concat_arrays([self._results, results.take(unique_indices)]),
                [],
            )
            self._index.extend(strings.take(unique_indices))
