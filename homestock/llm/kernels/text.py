"""Tokenization, character n-gram and hashing kernels for Arrow string columns. Inputs must not contain nulls."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homestock.kernels.arrays import lengths_to_offsets, concat_aranges

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

MEGABYTE = 1 << 20
_ROW_BYTES = 64
_CHARS_PER_CHUNK = 1 << 16


def slices_by_bytes(texts: pa.Array, target_bytes: int) -> Iterable[slice]:
    """Return consecutive row slices of about `target_bytes` each. An oversized text is never split."""
    row_sizes = np.asarray(pc.binary_length(texts), np.int64) + _ROW_BYTES
    starts = find_run_starts((np.cumsum(row_sizes) - row_sizes) // target_bytes)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def slice_batches(batches: Batches, target_bytes: int = MEGABYTE) -> Batches:
    """Split batches by the byte size of `text`, so that memory usage does not depend on Spark's batch size."""
    for batch in batches:
        yield from (
            batch[rows] for rows in slices_by_bytes(batch["text"], target_bytes)
        )
        pa.default_memory_pool().release_unused()


def apply_sliced(
    kernel: Callable[[pa.Array], Columns], target_bytes: int, texts: pa.Array
) -> pa.StructArray:
    """Apply a kernel to the texts one slice at a time and return its output columns as a struct array."""
    batches = slice_batches(iter([pa.record_batch({"text": texts})]), target_bytes)
    return pa.concat_arrays(
        [pa.record_batch(kernel(batch["text"])).to_struct_array() for batch in batches]
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their zero-based offsets."""
    _, offsets_buffer, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets without copying the bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between adjacent offsets. Empty ranges sum to 0, and unsigned integers wrap on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a deterministic, platform-independent 64-bit hash of each string."""
    hashes = np.empty(len(strings), np.uint64)
    for rows in slices_by_bytes(strings, MEGABYTE // 4):
        data, offsets = strings_to_bytes(strings[rows])
        hashes[rows] = range_sums(
            mix((concat_aranges(np.diff(offsets)) + 1) << 8 | data), offsets
        )
    return mix(hashes)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order: `codes` index into `vocabulary`, and `counts` holds words per text."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace: space and the characters from tab through carriage return."""
    words = pc.ascii_split_whitespace(texts)
    non_empty = np.asarray(pc.binary_length(words.values)) > 0
    encoded = pc.dictionary_encode(words.values.filter(non_empty))
    return TokenizedTexts(
        np.asarray(encoded.indices),
        encoded.dictionary,
        range_sums(non_empty, np.asarray(words.offsets)),
    )


def hash_char_ngrams(
    texts: pa.Array, orders: Sequence[int], hash_bits: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield, per chunk, each position's row index and, for each order, the hash bucket of the n-gram starting there.

    Texts are padded with spaces so that no n-gram spans two texts.
    """
    padding = " " * (max(orders) - 1)
    code_points = np.frombuffer(
        padding.join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(np.asarray(pc.utf8_length(texts)) + len(padding))
    for start in range(0, offsets[-1], _CHARS_PER_CHUNK):
        stop = min(start + _CHARS_PER_CHUNK, offsets[-1])
        hashes = np.ones(stop - start, np.uint32)
        buckets = []
        for step in range(max(orders)):
            hashes = (
                (hashes ^ (hashes >> 15)) + code_points[start + step : stop + step]
            ) * np.uint32(0x9E3779B1)
            if step + 1 in orders:
                buckets.append(hashes >> (32 - hash_bits))
        yield np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        ), buckets
