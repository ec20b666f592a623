"""A run-length Burrows-Wheeler transform (BWT) index, and matching statistics of a text against the rest of itself.

The index samples the suffix array only at the boundaries of each BWT run (Gagie, Navarro and Prezza, 2018). Within a
run, adjacent suffixes are preceded by the same symbol, so extending them to the left grows their common prefix by one.
Direct comparisons are therefore only needed at run boundaries, and repetitive text has few runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from homestock.llm.kernels.text import find_run_starts

SEPARATOR = 1
_SYMBOL_BITS = 9
_SYMBOLS_PER_WORD = 7


class RunLengthIndex(NamedTuple):
    """The symbol and length of each BWT run, and the text positions of its first and last suffixes."""

    symbols: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def concat_with_separators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate byte strings into one symbol array, with a separator after each string."""
    return np.insert(data.astype(np.int16) + SEPARATOR + 1, offsets[1:], SEPARATOR)


def _pack_symbols(text: np.ndarray) -> np.ndarray:
    """Pack the next `_SYMBOLS_PER_WORD` symbols at each position, including the end, into an order-preserving integer."""
    padded = np.pad(text, (0, _SYMBOLS_PER_WORD))
    packed = np.zeros(len(text) + 1, np.int64)
    for step in range(_SYMBOLS_PER_WORD):
        packed <<= _SYMBOL_BITS
        packed |= padded[step : step + len(packed)]
    return packed


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    keys = _pack_symbols(text)[:-1]
    suffix_array = np.empty(len(text), np.int64)
    ranks = np.zeros(len(text) + 1, np.int64)
    tied = slots = np.arange(len(text))
    prefix_length = _SYMBOLS_PER_WORD
    key_order = np.argsort(keys)
    while len(tied):
        tied = suffix_array[slots] = tied[key_order]
        starts = find_run_starts(keys[key_order])
        sizes = np.diff(starts, append=len(tied))
        ranks[tied] = group_ranks = np.repeat(slots[starts] + 1, sizes)
        is_tied = np.ones(len(tied), bool)
        is_tied[starts[sizes == 1]] = False
        tied, slots = tied[is_tied], slots[is_tied]
        keys = group_ranks[is_tied] * len(ranks) + ranks.take(
            tied + prefix_length, mode="clip"
        )
        prefix_length = 2 * prefix_length
        key_order = np.argsort(keys, kind="stable")
    return suffix_array


def build_index(text: np.ndarray) -> RunLengthIndex:
    """Index a text that ends with a separator, keeping only the suffix array samples at run boundaries."""
    suffix_array = build_suffix_array(text)
    bwt = text[suffix_array - 1]
    starts = find_run_starts(bwt)
    lengths = np.diff(starts, append=len(text))
    return RunLengthIndex(
        bwt[starts], lengths, suffix_array[starts], suffix_array[starts + lengths - 1]
    )


def compute_matching_statistics(index: RunLengthIndex, text: np.ndarray) -> np.ndarray:
    """Return the length of the longest separator-free substring starting at each position that also occurs elsewhere."""
    symbol_order = np.argsort(index.symbols, kind="stable")
    symbols = index.symbols[symbol_order]
    # After one LF-mapping step, the end of a run is adjacent to the start of the next run of the same symbol.
    last_samples, first_samples = (
        (samples[symbol_order] - 1) % len(text)
        for samples in (index.lasts, index.firsts)
    )
    pair_indices = np.flatnonzero(
        (symbols[1:] == symbols[:-1]) & (symbols[1:] != SEPARATOR)
    )
    lcp = np.zeros(len(symbols), np.int64)
    lcp[pair_indices] = _common_prefix_lengths(
        text, last_samples[pair_indices], first_samples[pair_indices + 1]
    )
    positions = np.arange(len(text))
    match_lengths = np.zeros(len(text), np.int64)
    for sample_positions in (last_samples, np.roll(first_samples, -1)):
        # Scanning right to left, the match end stays fixed until the next sample or separator resets it.
        match_ends = np.where(text == SEPARATOR, positions, len(text))
        match_ends[sample_positions] = sample_positions + lcp
        match_lengths = np.maximum(
            match_lengths, np.minimum.accumulate(match_ends[::-1])[::-1] - positions
        )
    return match_lengths


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, comparing packed words, then single symbols."""
    lengths = np.zeros(len(left), np.int64)
    for units, stride in (
        (_pack_symbols(text), _SYMBOLS_PER_WORD),
        (np.append(text, 0), 1),
    ):
        matching = np.flatnonzero(units[left + lengths] == units[right + lengths])
        while len(matching):
            lengths[matching] = new_lengths = lengths[matching] + stride
            matching = matching.compress(
                units[left[matching] + new_lengths]
                == units[right[matching] + new_lengths]
            )
    return lengths
