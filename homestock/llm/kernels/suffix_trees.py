"""Splitting texts into truncated word-level suffixes, and counting phrases in subtrees of their suffix tree.

Suffixes are shuffled in packs. A pack holds all suffixes from one slice that share a `lang` and a `cell` (a hash
partition of prefixes). It is serialized as text, with a space after each word and `END_TOKEN` after each suffix. `load`
is the uncompressed size in bytes and `packed` is the Zstandard-compressed payload.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homestock.kernels.arrays import lengths_to_offsets
from homestock.llm.kernels.text import (
    MEGABYTE,
    Batches,
    Columns,
    TokenizedTexts,
    to_list_array,
    strings_to_bytes,
    hash_strings,
    mix,
    find_run_starts,
    slice_batches,
    split_words,
    bytes_to_strings,
)

# Segment delimiters. Phrases never span a segment boundary.
BREAK_CHARS = b".,;:!?\x0a\x0b\x0c\x0d"
END_TOKEN = "."
# Single words are counted separately, so partitioning starts with two-word prefixes.
INITIAL_DEPTH = 2

_SLICE_BYTES = 2 * MEGABYTE
_IS_BREAK = np.isin(np.arange(256), list(BREAK_CHARS))
_BYTE_TRANSLATION_TABLE = np.frombuffer(
    bytes.maketrans(BREAK_CHARS + b"\t", b" " * (len(BREAK_CHARS) + 1)).lower(),
    np.uint8,
)


def _split_normalized_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Lowercase ASCII letters and replace delimiters with spaces. Return the words and the normalized bytes."""
    data, offsets = strings_to_bytes(texts)
    normalized = _BYTE_TRANSLATION_TABLE.take(data)
    return split_words(bytes_to_strings(normalized, offsets)), normalized


def _mark_segment_starts(texts: pa.Array, normalized: np.ndarray) -> np.ndarray:
    """Flag each word that follows a segment delimiter or starts a text, with one extra entry for the end of input."""
    data, offsets = strings_to_bytes(texts)
    is_word_byte = normalized != ord(" ")
    follows_boundary = np.insert(~is_word_byte, 0, True)
    follows_boundary[offsets] = True
    word_starts = np.flatnonzero(is_word_byte & follows_boundary[:-1])
    is_segment_start = np.zeros(len(word_starts) + 1, bool)
    is_segment_start[
        np.searchsorted(word_starts, np.flatnonzero(_IS_BREAK.take(data)))
    ] = True
    is_segment_start[np.searchsorted(word_starts, offsets)] = True
    return is_segment_start


def count_words(batches: Batches) -> Batches:
    """Count words by language within each slice, yielding (lang, phrase, count) rows."""
    for batch in slice_batches(batches, 4 * _SLICE_BYTES):
        words = _split_normalized_words(batch["text"])[0]
        languages = pc.dictionary_encode(batch["lang"])
        keys = (
            np.repeat(np.asarray(languages.indices, np.int64), words.counts) << 32
            | words.codes
        )
        keys, counts = np.unique(keys, return_counts=True)
        key_columns = {
            "lang": languages.dictionary.take(keys >> 32),
            "phrase": words.vocabulary.take(keys & 0xFFFFFFFF),
        }
        yield pa.record_batch(key_columns | {"count": counts})


class Suffixes(NamedTuple):
    """Truncated suffixes, stored as start positions and lengths within `words`."""

    words: TokenizedTexts
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def unpack(cls, packs: pa.Table | pa.RecordBatch) -> Suffixes:
        """Decompress and deserialize the suffixes in `packs`."""
        codec = pa.Codec("zstd")
        sizes = packs["load"].to_pylist()
        texts = [
            codec.decompress(payload.as_buffer(), size)
            for payload, size in zip(packs["packed"], sizes, strict=True)
        ]
        words = split_words(
            bytes_to_strings(
                np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(sizes)
            )
        )
        ends = np.flatnonzero(
            words.codes == pc.index(words.vocabulary, END_TOKEN).as_py()
        )
        lengths = np.diff(ends, prepend=-1) - 1
        return cls(words, ends - lengths, lengths)

    def rows(self) -> np.ndarray:
        """Return the row index of each suffix's source text or pack."""
        counts = np.diff(
            np.searchsorted(self.starts, lengths_to_offsets(self.words.counts))
        )
        return np.repeat(np.arange(len(counts)), counts)

    def pack(self, group_ids: np.ndarray) -> tuple[Columns, np.ndarray]:
        """Serialize each group of suffixes. Return the `load` and `packed` columns and one suffix index per group."""
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))),
            kind="stable",
        )
        word_offsets = lengths_to_offsets(self.lengths[order] + 1)
        positions = np.repeat(
            self.starts[order] - word_offsets[:-1], np.diff(word_offsets)
        ) + np.arange(word_offsets[-1])
        codes = self.words.codes.take(positions, mode="clip")
        codes[word_offsets[1:] - 1] = len(self.words.vocabulary)
        padded_vocab = pc.binary_join_element_wise(
            pa.concat_arrays([self.words.vocabulary, pa.array([END_TOKEN])]), "", " "
        )
        (data, offsets), group_starts = strings_to_bytes(
            padded_vocab.take(codes)
        ), find_run_starts(group_ids[order])
        codec, offsets = (
            pa.Codec("zstd"),
            offsets[np.append(word_offsets[group_starts], word_offsets[-1])],
        )
        payloads = [
            codec.compress(data[start:stop], asbytes=True)
            for start, stop in pairwise(offsets.tolist())
        ]
        return {
            "load": np.diff(offsets),
            "packed": pa.array(payloads, pa.binary()),
        }, order[group_starts]

    def prefix_hashes(self, depth: int) -> np.ndarray:
        """Hash the first `depth` words of each suffix, or the whole suffix if it is shorter."""
        vocab_hashes = hash_strings(self.words.vocabulary)
        hashes = np.zeros(len(self.starts), np.uint64)
        for step in range(depth):
            word_hashes = vocab_hashes[
                self.words.codes.take(self.starts + step, mode="clip")
            ]
            hashes = mix(3 * hashes + word_hashes * (step < self.lengths))
        return (hashes >> 1).view(np.int64)

    def prefixes(self, indices: np.ndarray, depth: int) -> pa.Array:
        """Return the first `depth` words of the selected suffixes as space-separated strings."""
        codes = self.words.codes[
            (self.starts[indices, None] + np.arange(depth)).ravel()
        ]
        return pc.binary_join(
            to_list_array(
                self.words.vocabulary.take(codes), np.full(len(indices), depth)
            ),
            " ",
        )


def _partition_suffixes(
    suffixes: Suffixes,
    depth: int,
    languages: pa.Array,
    cells: np.ndarray,
    num_parts: np.ndarray,
) -> pa.RecordBatch:
    """Hash-partition each row's cell into its `num_parts` subcells by the first `depth` words of each suffix."""
    rows = suffixes.rows()
    parent_keys = np.column_stack([cells, pc.dictionary_encode(languages).indices])
    _, first_rows, parent_keys = np.unique(
        parent_keys, axis=0, return_index=True, return_inverse=True
    )
    part_ids = suffixes.prefix_hashes(depth) % num_parts[rows]
    packs, representatives = suffixes.pack(
        lengths_to_offsets(num_parts[first_rows])[parent_keys.ravel()][rows] + part_ids
    )
    subcells = mix(
        mix(cells[rows[representatives]]) + part_ids[representatives].astype(np.uint64)
    ).view(np.int64)
    return pa.record_batch(
        {"lang": languages.take(rows[representatives]), "cell": subcells} | packs
    )


def cut_suffixes(longest: int, cells: int, batches: Batches) -> Batches:
    """Pack suffixes of two or more words, hash-partitioned by their initial prefix into `cells` cells per language.

    Each suffix is truncated after `longest` words or at the end of its segment.
    """
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, normalized = _split_normalized_words(batch["text"])
        is_boundary = _mark_segment_starts(batch["text"], normalized)
        starts = np.flatnonzero(~is_boundary[1:])
        lengths = np.minimum(
            np.flatnonzero(is_boundary)[np.cumsum(is_boundary)[starts]] - starts,
            longest,
        )
        suffixes = Suffixes(words, starts, lengths)
        language_hashes = hash_strings(batch["lang"]).view(np.int64)
        yield _partition_suffixes(
            suffixes,
            INITIAL_DEPTH,
            batch["lang"],
            language_hashes,
            np.full(len(batch), cells),
        )


def lengthen_prefixes(depth: int, batches: Batches) -> Batches:
    """Repartition each pack's cell into `parts` subcells by prefixes of `depth` words."""
    for packs in _rebatch_by_load(batches):
        cells = np.asarray(packs["cell"])
        num_parts = np.asarray(packs["parts"])
        yield _partition_suffixes(
            Suffixes.unpack(packs), depth, packs["lang"], cells, num_parts
        )


def _rebatch_by_load(batches: Batches) -> Batches:
    for packs in batches:
        batch_starts = find_run_starts(
            lengths_to_offsets(np.asarray(packs["load"]))[:-1] // (2 * _SLICE_BYTES)
        ).tolist()
        yield from (
            packs[start:stop] for start, stop in pairwise([*batch_starts, len(packs)])
        )


class TrieLevel(NamedTuple):
    """The trie nodes at one depth: each node's parent, a representative suffix and the count of suffixes ending there."""

    parents: np.ndarray
    witnesses: np.ndarray
    leaf_totals: np.ndarray


def build_subtrees(
    suffixes: Suffixes, roots: np.ndarray, min_count_at: Callable[[int], int]
) -> list[TrieLevel]:
    """Build suffix tries breadth-first under `roots`. Nodes with fewer than `min_count_at(depth)` suffixes become leaves."""
    levels = []
    active = np.arange(len(roots))
    nodes = roots
    while len(active):
        depth = len(levels) + 1
        edges = (
            nodes.astype(np.int64) << 32
            | suffixes.words.codes[suffixes.starts[active] + depth - 1]
        )
        encoded = pc.dictionary_encode(pa.array(mix(edges)))
        parents = nodes
        nodes = np.asarray(encoded.indices)
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[nodes] = np.arange(len(nodes))
        is_terminal = (suffixes.lengths[active] == depth) | (
            np.bincount(nodes) < min_count_at(depth)
        )[nodes]
        levels.append(
            TrieLevel(
                parents[representatives],
                active[representatives],
                np.bincount(nodes[is_terminal], minlength=len(representatives)),
            )
        )
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]
    return levels


def count_phrases(min_count: int, packs: pa.Table) -> pa.Table:
    """Return (lang, phrase, count) rows for one group's subtrees by summing leaf totals bottom-up.

    The group contains every suffix under its prefixes, so counts at its `depth` or deeper are complete and are filtered
    by `min_count`. Shallower nodes are shared with other groups, so their partial counts are emitted unfiltered.
    """

    def min_count_at(depth: int) -> int:
        return min_count if depth >= packs["depth"][0].as_py() else 1

    suffixes = Suffixes.unpack(packs)
    languages = packs["lang"].combine_chunks()
    rows = suffixes.rows()
    levels = build_subtrees(
        suffixes,
        np.asarray(pc.dictionary_encode(languages).indices)[rows],
        min_count_at,
    )
    results = []
    for depth, level in reversed(list(enumerate(levels, 1))):
        totals = level.leaf_totals
        output_nodes = np.flatnonzero((totals >= min_count_at(depth)) & (depth > 1))
        phrases = suffixes.prefixes(level.witnesses[output_nodes], depth)
        results.append(
            {
                "lang": languages.take(rows[level.witnesses[output_nodes]]),
                "phrase": phrases,
                "count": totals[output_nodes],
            }
        )
        if depth > 1:
            np.add.at(levels[depth - 2].leaf_totals, level.parents, totals)
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(map(pa.table, results))


def count_in_place(batches: Batches) -> Batches:
    """Yield unfiltered partial phrase counts for each slice of a partition's packs."""
    for packs in _rebatch_by_load(batches):
        yield from count_phrases(1, pa.Table.from_batches([packs])).to_batches()
