"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value, level 1 the
second chunk of the values that need one, and so on. Each level consists of three little-endian byte strings:

- `chunks`: the bit-packed chunks;
- `continues`: a bitmap of the chunks whose value continues on the next level, padded to 512-bit blocks;
- `ranks`: the number of set bits before each block, as 32-bit integers.

The last level has only chunks. The number of set bits before a chunk's bit is its successor's index on the next level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

Level = Mapping[str, bytes]

# Bits per chunk on each level. Each width divides 8, and the widths sum to 32.
CHUNK_WIDTHS = (8, 2, 2, 4, 8, 8)
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit integers, using as many levels as the largest value needs."""
    levels = []
    for width in CHUNK_WIDTHS:
        chunks = _pack(values.astype(np.uint8) & ((1 << width) - 1), width)
        values = values >> width
        if not (continues := values > 0).any():
            break
        bitmap = np.packbits(
            np.pad(continues, (0, -len(continues) % _BLOCK_BITS)), bitorder="little"
        )
        popcounts = (
            np.bitwise_count(bitmap.view("<u8")).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        )
        ranks = (np.cumsum(popcounts) - popcounts).astype("<u4")
        levels.append(
            {"chunks": chunks, "continues": bitmap.tobytes(), "ranks": ranks.tobytes()}
        )
        values = values.compress(continues)
    return [*levels, {"chunks": chunks, "continues": b"", "ranks": b""}]


def _pack(chunks: np.ndarray, width: int) -> bytes:
    chunks_per_byte = 8 // width
    chunks = np.pad(chunks, (0, -len(chunks) % chunks_per_byte))
    return sum(
        chunks[i::chunks_per_byte] << (i * width) for i in range(chunks_per_byte)
    ).tobytes()


def _unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    data = np.frombuffer(packed, np.uint8)
    chunks = np.stack([data >> shift for shift in range(0, 8, width)], axis=1).ravel()[
        :count
    ]
    return (chunks & ((1 << width) - 1)).astype(np.uint32)


def decode(levels: Sequence[Level], count: int, depth: int = 0) -> np.ndarray:
    """Decode all `count` values in order."""
    values = _unpack(levels[depth]["chunks"], CHUNK_WIDTHS[depth], count)
    if depth + 1 < len(levels):
        bits = np.unpackbits(
            np.frombuffer(levels[depth]["continues"], np.uint8), bitorder="little"
        )
        continued_indices = np.flatnonzero(bits.view(bool))
        values[continued_indices] |= (
            decode(levels, len(continued_indices), depth + 1) << CHUNK_WIDTHS[depth]
        )
    return values


def decode_at(
    levels: Sequence[Level], indices: np.ndarray, depth: int = 0
) -> np.ndarray:
    """Decode the values at `indices`. Each lookup reads one chunk, one rank entry and one bitmap block per level."""
    level, width = levels[depth], CHUNK_WIDTHS[depth]
    bit_offsets = indices.astype(np.int64) * width
    values = (
        np.frombuffer(level["chunks"], np.uint8)[bit_offsets >> 3] >> (bit_offsets & 7)
    ) & ((1 << width) - 1)
    if depth + 1 < len(levels):
        continues = (
            np.frombuffer(level["continues"], np.uint8)[indices >> 3] >> (indices & 7)
        ) & 1 == 1
        values[continues] |= (
            decode_at(levels, _rank(level, indices[continues]), depth + 1) << width
        )
    return values


def _rank(level: Level, indices: np.ndarray) -> np.ndarray:
    """Count the set bits before each index in the level's continuation bitmap."""
    blocks, bit_offsets = np.divmod(indices, _BLOCK_BITS)
    words = np.frombuffer(level["continues"], "<u8").reshape(-1, _BLOCK_WORDS)[blocks]
    shifts = 64 - (bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS)).clip(0, 64)
    preceding_bits = np.where(shifts < 64, words << shifts.astype(np.uint64), 0)
    return np.frombuffer(level["ranks"], "<u4")[blocks] + np.bitwise_count(
        preceding_bits
    ).sum(axis=1, dtype=np.int64)
