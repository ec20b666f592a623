"""Word shingle sets as 64-bit hashes, and their MinHash labels for each tree of an LSH forest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from homestock.kernels.arrays import lengths_to_offsets, concat_aranges
from homestock.llm.kernels.text import (
    Columns,
    to_list_array,
    mix,
    range_sums,
    split_words,
)

# A label is a sequence of MinHash values. The first few are hashed into `root`; the rest each add one byte to `path`.
ROOT_DEPTH = 4
PATH_DEPTH = 7


def shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles as a flat array with offsets. A text under `width` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = np.repeat(lengths_to_offsets(words.counts)[:-1], counts) + concat_aranges(
        counts
    )
    text_lengths = np.repeat(words.counts, counts)
    shingles = hashes[starts]
    for step in range(1, width):
        shingles = mix(
            shingles * 3
            + hashes.take(starts + step, mode="clip") * (step < text_lengths)
        )
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(range_sums(is_first, offsets))


def shingle_lists(width: int, texts: pa.Array) -> Columns:
    """Return each text's full shingle set as a list column."""
    shingles, offsets = shingle_sets(width, texts)
    return {"shingles": to_list_array(shingles.view(np.int64), np.diff(offsets))}


def sketch(width: int, trees: int, texts: pa.Array) -> Columns:
    """Compute the size, 128-bit digest and per-tree MinHash labels of each text's shingle set."""
    shingles, offsets = shingle_sets(width, texts)
    sizes = np.diff(offsets)
    shingles32 = shingles.astype(np.uint32)
    multipliers = (
        mix(np.arange(1, trees * (ROOT_DEPTH + PATH_DEPTH) + 1)).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(texts), len(multipliers)), np.uint64)
    starts = offsets[:-1][sizes > 0]
    signatures[sizes > 0] = np.stack(
        [
            np.minimum.reduceat(shingles32 * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    levels = signatures.reshape(len(texts) * trees, -1).T
    roots = mix(np.tile(np.arange(1, trees + 1), len(texts)))
    paths = np.zeros(len(texts) * trees, np.uint64)
    for level in levels[:ROOT_DEPTH]:
        roots = mix(roots + level)
    for level in levels[ROOT_DEPTH:]:
        paths = paths << 8 | mix(level) >> 56
    labels = pa.record_batch(
        {"root": roots.view(np.int64), "path": paths.view(np.int64)}
    ).to_struct_array()
    return {
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        "labels": to_list_array(labels, np.full(len(texts), trees)),
    }
