"""Content-defined chunking of byte strings into overlapping phrases, and duplicate substring detection across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from homestock.kernels.arrays import lengths_to_offsets, concat_aranges
from homestock.llm.kernels import run_index
from homestock.llm.kernels.text import (
    MEGABYTE,
    Batches,
    strings_to_bytes,
    mix,
    find_run_starts,
    slice_batches,
)

# Small enough for one chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = MEGABYTE // 16


def anchors(data: np.ndarray, anchor_bytes: int, window: int) -> np.ndarray:
    """Return each sliding window's anchor (minimizer): the minimum hash of its substrings of length `anchor_bytes`."""
    hashes, span = data.astype(np.uint64), 1
    for multiplier in mix(np.arange(1, (anchor_bytes - 1).bit_length() + 1)) | 1:
        step = min(span, anchor_bytes - span)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        span = span + step
    hashes = mix(hashes)
    while span < window:
        step = min(span - anchor_bytes + 1, window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _find_anchor_runs(
    data: np.ndarray, anchor_bytes: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and value of each run of equal anchors."""
    starts, values = [], []
    for offset in range(0, len(data) - window + 1, CHUNK_BYTES):
        chunk_anchors = anchors(
            data[offset : offset + CHUNK_BYTES + window - 1], anchor_bytes, window
        )
        run_starts = find_run_starts(chunk_anchors)
        starts.append(offset + run_starts)
        values.append(chunk_anchors[run_starts])
    starts = np.concatenate(starts)
    values = np.concatenate(values)
    return starts[run_starts := find_run_starts(values)], values[run_starts]


def cut_phrases(anchor_bytes: int, window: int, batches: Batches) -> Batches:
    """Split each `text`, located at offset `origin` in its `doc`, into phrases of consecutive windows sharing an anchor.

    Every window belongs to exactly one phrase. `recurs` flags phrases that may contain two identical windows.
    """
    max_windows = window - anchor_bytes + 1
    for batch in slice_batches(batches):
        data, offsets = strings_to_bytes(batch["text"])
        if len(data) < window:
            continue
        run_starts, run_anchors = _find_anchor_runs(data, anchor_bytes, window)
        starts = np.union1d(run_starts, offsets[offsets < len(data)])
        rows = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - window + 1
        )
        # Periodic text can keep the same anchor indefinitely, so split long runs into several phrases.
        phrase_counts = -(np.minimum(starts - stops, 0) // max_windows)
        starts, stops, rows = (
            np.repeat(column, phrase_counts) for column in (starts, stops, rows)
        )
        starts += concat_aranges(phrase_counts) * max_windows
        lengths = np.minimum(stops - starts, max_windows) + window - 1
        raw = data.tobytes()
        phrases = (
            raw[start : start + length]
            for start, length in zip(starts.tolist(), lengths.tolist(), strict=True)
        )
        metadata = np.fromiter(
            (
                (xxhash.xxh3_64_intdigest(p), _has_repeated_overlap(p, window))
                for p in phrases
            ),
            "u8, ?",
            len(starts),
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "origin": batch["origin"].take(rows),
                "start": np.asarray(batch["origin"])[rows] + starts - offsets[rows],
                "length": lengths,
                "anchor": run_anchors[
                    np.searchsorted(run_starts, starts, "right") - 1
                ].view(np.int64),
                "digest": metadata["f0"].astype(np.int64),
                "recurs": metadata["f1"].copy(),
            }
        )


def _has_repeated_overlap(phrase: bytes, window: int) -> bool:
    """Check whether the overlap of all windows recurs later in the phrase, which it must if two windows are equal."""
    last_start = len(phrase) - window
    return phrase.find(phrase[last_start:window], last_start + 1) >= 0


def mark_repeats(window: int, batches: Batches) -> Batches:
    """Yield the (doc, start, stop) ranges covered by matches of at least `window` bytes. Input must be sorted by anchor."""
    for batch in _rebatch_by_anchor(batches):
        data, offsets = strings_to_bytes(batch["text"])
        text = run_index.concat_with_separators(data, offsets)
        is_duplicate = (
            run_index.compute_matching_statistics(run_index.build_index(text), text)
            >= window
        )
        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        phrase_starts = offsets[:-1] + np.arange(len(batch))
        rows = np.searchsorted(phrase_starts, starts, "right") - 1
        shift = (np.asarray(batch["start"]) - phrase_starts)[rows]
        ranges = {"start": starts + shift, "stop": stops + shift + window - 1}
        yield pa.record_batch({"doc": batch["doc"].take(rows)} | ranges)


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `CHUNK_BYTES`, keeping phrases with the same anchor in the same batch."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = find_run_starts(np.asarray(pending["anchor"]))
        offsets = lengths_to_offsets(np.asarray(pc.binary_length(pending["text"])))
        batch_starts = group_starts[
            find_run_starts(offsets[group_starts] // CHUNK_BYTES)
        ]
        for start, stop in zip(batch_starts[:-1], batch_starts[1:], strict=True):
            yield pending[start:stop]
        pending = pending[batch_starts[-1] :]
    if pending is not None:
        yield pending
