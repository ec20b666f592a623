"""Fuzzy term lookup in a trie, using Levenshtein automata vectorized over many words.

Each word's automaton is simulated with one bitmask per edit count (Wu and Manber, 1992): bit i is set if the first i
characters of the word are within that many edits of the characters consumed so far. The search descends the trie and
prunes a branch as soon as no state is active, so most of the lexicon is never visited. An edit is an insertion, a
deletion, a substitution or a transposition of adjacent characters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homestock.kernels.arrays import lengths_to_offsets, concat_aranges
from homestock.llm.kernels.text import Batches, range_sums

Count = TypeVar("Count")

# A term ending in this marker is a stem and matches as a word prefix.
STEM_MARKER = "*"
# Wildcard in a word that matches any single character.
MASK_CHAR = "*"
# Maximum term length for fuzzy matching. Longer terms require an exact match.
MAX_TERM_LENGTH = 26
# A term allows one edit for each of these length thresholds that it meets.
EDIT_LENGTH_THRESHOLDS = (5, 9)
NUM_DISTANCES = len(EDIT_LENGTH_THRESHOLDS) + 1
# Length range of learned stems.
SHORTEST_STEM, LONGEST_STEM = 4, 10

# Words are truncated to this length. No term can match beyond it, and the automaton states fit in 32 bits.
_MAX_WORD_LETTERS = MAX_TERM_LENGTH + NUM_DISTANCES
_PAIRS_PER_CHUNK = 1 << 18


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance at which a word still matches the term."""
    return sum(
        length <= len(term.removesuffix(STEM_MARKER)) <= MAX_TERM_LENGTH
        for length in EDIT_LENGTH_THRESHOLDS
    )


class Trie:
    """Array-backed trie of terms. Nodes are numbered breadth-first, so a node's children form a contiguous range."""

    def __init__(self, terms: Sequence[str]) -> None:
        stripped_terms = {
            term_id: term.removesuffix(STEM_MARKER)
            for term_id, term in enumerate(terms)
        }
        self._long_numbers = np.flatnonzero(
            [len(text) > MAX_TERM_LENGTH for text in stripped_terms.values()]
        )
        self._long_terms = pa.array(
            [stripped_terms.pop(term_id) for term_id in self._long_numbers], pa.string()
        )
        prefixes = {
            text[:length]
            for text in stripped_terms.values()
            for length in range(1, len(text) + 1)
        }
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = 1 + np.cumsum(self._children) - self._children
        self._alphabet, self._letters = np.unique(
            [ord(p[-1]) if p else 0 for p in prefixes], return_inverse=True
        )
        self._widest = np.bincount(list(map(len, prefixes))).max()
        self._terms = len(terms)
        # Per node: ids of the whole-word term and the stem ending there, and the most edits allowed in its subtree.
        self._ending = np.full((2, len(prefixes)), -1)
        self._budget = np.zeros(len(prefixes), np.int8)
        for term_id, text in reversed(stripped_terms.items()):
            self._ending[int(terms[term_id] != text), node_by_prefix[text]] = term_id
            path = [node_by_prefix[text[: length + 1]] for length in range(len(text))]
            self._budget[path] = np.maximum(
                self._budget[path], max_edit_distance(terms[term_id])
            )

    def nearest(self, words: pa.Array) -> np.ndarray:
        """Return each word's nearest term as `term_id * NUM_DISTANCES + distance`, or -1. Ties go to the lowest id."""
        chunk_size = min(
            max(_PAIRS_PER_CHUNK // max(self._widest, len(self._alphabet)), 64), 4096
        )
        chunk_ranks = [
            self._search(words[start : start + chunk_size])
            for start in range(0, len(words), chunk_size)
        ]
        ranks = np.concatenate([np.empty(0, np.int64), *chunk_ranks])
        long_term_indices = pc.index_in(words, self._long_terms)
        np.minimum.at(
            ranks,
            np.flatnonzero(long_term_indices.is_valid()),
            self._long_numbers[np.asarray(long_term_indices.drop_null())],
        )
        distances, term_ids = np.divmod(ranks, self._terms + 1)
        return np.where(
            distances < NUM_DISTANCES, term_ids * NUM_DISTANCES + distances, -1
        )

    def _letter_masks(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the match bitmask for each (word, alphabet character) pair, and each word's accepting state."""
        words = pc.utf8_slice_codeunits(words, 0, _MAX_WORD_LETTERS)
        lengths = np.asarray(pc.utf8_length(words))
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        char_indices = np.searchsorted(self._alphabet, code_points).clip(
            max=len(self._alphabet) - 1
        )
        masks = np.zeros(len(words) * len(self._alphabet), np.uint32)
        bits = (
            (self._alphabet[char_indices] == code_points)
            << (concat_aranges(lengths) + 1)
        ).astype(np.uint32)
        np.add.at(
            masks,
            np.repeat(np.arange(len(words)) * len(self._alphabet), lengths)
            + char_indices,
            bits,
        )
        wildcard_masks = range_sums(
            (code_points == ord(MASK_CHAR)) << (concat_aranges(lengths) + 1),
            lengths_to_offsets(lengths),
        ).astype(np.uint32)
        return masks | wildcard_masks.repeat(len(self._alphabet)), (
            1 << lengths
        ).astype(np.uint32)

    def _search(self, words: pa.Array) -> np.ndarray:
        masks, accept_states = self._letter_masks(words)
        best_ranks = np.full(len(words), NUM_DISTANCES * (self._terms + 1))
        word_ids, nodes, depth = (
            np.arange(len(words)),
            np.zeros(len(words), np.int64),
            0,
        )
        states = [
            np.uint32((2 << edits) - 1) & (2 * accept_states - 1)
            for edits in range(NUM_DISTANCES)
        ]
        swaps = [np.zeros_like(accept_states)] * (NUM_DISTANCES - 1)
        while len(word_ids):
            child_counts = self._children[nodes]
            depth = depth + 1
            parent_indices = np.repeat(np.arange(len(word_ids)), child_counts)
            word_ids, nodes = word_ids[parent_indices], self._first_child[nodes][
                parent_indices
            ] + concat_aranges(child_counts)
            match_masks, valid_masks = (
                masks[word_ids * len(self._alphabet) + self._letters[nodes]],
                2 * accept_states[word_ids] - 1,
            )
            prev_states = [state[parent_indices] for state in states]
            states = _advance_states(
                prev_states,
                [swap[parent_indices] for swap in swaps],
                match_masks,
                valid_masks,
            )
            active = np.flatnonzero(_min_edit_distance(states) <= self._budget[nodes])
            # A transposition is pending where this term character matches the word character after the next one.
            swaps = [
                (prev_state[active] << 2) & match_masks[active]
                for prev_state in prev_states[:-1]
            ]
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )
            for is_stem, term_ids in enumerate(self._ending[:, nodes]):
                terminals = np.flatnonzero(term_ids >= 0)
                distances = _min_edit_distance(
                    [
                        (
                            state[terminals]
                            if is_stem
                            else state[terminals] & accept_states[word_ids[terminals]]
                        )
                        for state in states
                    ]
                )
                is_match = distances <= max_edit_distance("?" * depth)
                ranks = (
                    distances[is_match].astype(int) * (self._terms + 1)
                    + term_ids[terminals[is_match]]
                )
                np.minimum.at(best_ranks, word_ids[terminals[is_match]], ranks)
        return best_ranks


def search_tile(forms: pa.Table, lexicon: pa.Table) -> pa.Table:
    """Return the nearest lexicon row and its edit distance for each `form` that matches a term."""
    lexicon = lexicon.append_column("length", pc.utf8_length(lexicon["term"]))
    lexicon = lexicon.sort_by(
        [("rank", "ascending"), ("length", "descending"), ("term", "ascending")]
    )
    words = forms["form"].combine_chunks()
    nearest = Trie(lexicon["term"].to_pylist()).nearest(words)
    term_ids, distances = np.divmod(nearest[nearest >= 0], NUM_DISTANCES)
    term_columns = {
        name: lexicon[name].take(term_ids) for name in ("term", "rank", "weights")
    }
    return pa.table(
        {
            "form": words.filter(nearest >= 0),
            "distance": distances.astype(np.int32),
            **term_columns,
        }
    )


def wilson_lower_bound(toxic: Count, clean: Count) -> Count:
    """Return the lower bound of the Wilson score interval (z = 2) for the toxic rate. Accepts numbers or columns."""
    return (toxic + 2 - 2 * (toxic / (toxic + clean) * clean + 1) ** 0.5) / (
        toxic + clean + 4
    )


def prune_terms(needed: float, batches: Batches) -> Batches:
    """Drop terms covered by a higher-confidence stem, and stems with too little evidence of their own.

    A stem is kept only if the lower bound on its toxic rate still exceeds `needed` after subtracting the counts of the
    higher-confidence terms it covers. Only terms that share their first `SHORTEST_STEM` characters affect each other.
    They must be contiguous in the input and sorted by descending confidence.
    """
    current_prefix = None
    for batch in batches:
        keep_mask = np.zeros(len(batch), bool)
        counts = np.column_stack([batch["toxic"], batch["clean"]])
        for row, term in enumerate(batch["term"].to_pylist()):
            if term[:SHORTEST_STEM] != current_prefix:
                current_prefix, selected_terms, covered_counts = (
                    term[:SHORTEST_STEM],
                    set(),
                    defaultdict(int),
                )
            stems = [
                term[:length] + STEM_MARKER
                for length in range(SHORTEST_STEM, min(len(term), LONGEST_STEM) + 1)
            ]
            residual_counts = counts[row] - covered_counts.get(term, 0)
            if (
                residual_counts[0]
                and selected_terms.isdisjoint(stems)
                and wilson_lower_bound(*residual_counts) > needed
            ):
                keep_mask[row] = True
                selected_terms.add(term)
                covered_counts.update(
                    {stem: covered_counts[stem] + residual_counts for stem in stems}
                )
        yield batch.select(["term", "rank"]).filter(keep_mask)


def _advance_states(
    states: list[np.ndarray],
    swaps: list[np.ndarray],
    match_masks: np.ndarray,
    valid_masks: np.ndarray,
) -> list[np.ndarray]:
    """Advance the automata by one term character, through a match or a single edit from the next lower edit count."""
    next_states = [(states[0] << 1) & match_masks]
    for lower_state, state, swap in zip(states, states[1:], swaps, strict=False):
        edited = (
            lower_state | (lower_state | next_states[-1]) << 1 | swap & match_masks << 1
        )
        next_states.append(((state << 1) & match_masks | edited) & valid_masks)
    return next_states


def _min_edit_distance(states: list[np.ndarray]) -> np.ndarray:
    """Return the minimum edit count. Each mask is a superset of the previous one, so this is the number of empty masks."""
    return sum((state == 0).view(np.int8) for state in states)
