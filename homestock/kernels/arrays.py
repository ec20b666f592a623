"""Conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array, mapping NaN to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def scatter_to_matrix(
    sparse_rows: ArrowColumn, num_cols: int, field: str = "value"
) -> np.ndarray:
    """Convert lists of structs indexed by `position` to dense matrix rows, filling missing entries with NaN."""
    entries = pc.list_flatten(sparse_rows)
    row_idx = np.repeat(
        np.arange(len(sparse_rows)), np.asarray(pc.list_value_length(sparse_rows))
    )
    matrix = np.full((len(sparse_rows), num_cols), np.nan)
    matrix[row_idx, np.asarray(pc.struct_field(entries, "position"))] = np.asarray(
        pc.struct_field(entries, field)
    )
    return matrix


def encode(
    values: ArrowColumn, dictionary: pa.Array | None = None
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values and return (indices, dictionary). Defaults to the sorted distinct values."""
    dictionary = pc.unique(values).sort() if dictionary is None else dictionary
    return np.asarray(pc.index_in(values, dictionary)).astype(np.int64), dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each `n` in `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of `batch_size` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer


def add_up(
    statistic: Callable[[pa.RecordBatch], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a fixed-size statistic over a task's batches and yield one row per element."""
    total = np.ravel(sum(statistic(batch) for batch in batches))
    yield pa.record_batch(
        {"entry": np.arange(len(total)), "amount": total.astype(float)}
    )
