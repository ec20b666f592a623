"""Counting, training and scoring kernels for the hashed maximum-entropy language model.

The model uses a hierarchical softmax. Every token is assigned a class and a slot within that class. The most frequent
tokens get dedicated slots; the rest are hashed to shared slots by prefix and suffix. Each shared slot has a subtree with
enough subclasses to give every sufficiently frequent token its own outcome. Each node on a token's path is a softmax
over unigram log probabilities plus one weight row per context feature. The remaining tokens in a slot share a pooled
outcome, whose probability is split in proportion to their counts.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from homestock.kernels.arrays import lengths_to_offsets
from homestock.llm.kernels.lookup import WorkerSingleton, StringIndex
from homestock.llm.kernels.text import (
    MEGABYTE,
    Batches,
    Columns,
    TokenizedTexts,
    to_list_array,
    strings_to_bytes,
    mix,
    range_sums,
    slice_batches,
    split_words,
)

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
# Branching factor of every softmax: the number of classes, slots per class and members per subclass.
_WIDTH_BITS = 4
WIDTH = 1 << _WIDTH_BITS
DEDICATED_SLOTS = 96
# Tokens beyond this frequency rank are represented in contexts by their prefix and suffix.
DEDICATED_CONTEXTS = 2048
# The lags of the tokens hashed by each feature: a bigram, a trigram and a skip bigram.
FEATURES = ((1,), (1, 2), (2,))
# The weight table has one region per feature at the class and slot levels, plus one for the subclass-level bigram.
# Each region has a step size (a fraction of the full update) and a prior pseudo-count at zero that damps its updates.
STEP_SIZES = (0.6, 0.2, 0.6, 0.6, 0.2, 0.6, 1.0)
PRIOR_COUNTS = (1.0, 2.0, 1.0, 1.0, 2.0, 1.0, 3.0)
NUM_REGIONS = len(STEP_SIZES)
# Weight of the evidence from earlier training rounds relative to the current round.
MEMORY = 0.3

SLICE_BYTES = 4 * MEGABYTE
_TOKENS_PER_STEP = 16384
_BLOCK_ROWS = 512
_PAIR_COLUMNS = np.tile(np.arange(WIDTH // 2), _TOKENS_PER_STEP)
# An outcome ID is node * WIDTH + branch. Node 0 selects the class and the next WIDTH nodes select the slot.
_FIRST_SLOT = WIDTH
_FIRST_SUBCLASS_MEMBER = WIDTH + WIDTH**2
# Task output for each visited weight row: the visit count and the observed and expected outcome proportions.
_GRADIENT_STATS_DTYPE = np.dtype(
    [("row", "<u2"), ("visits", "<f4"), ("shares", "<f2", 2 * WIDTH)]
)


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into ASCII-lowercased words and append `END_TOKEN`."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.vocabulary))
    return TokenizedTexts(
        codes,
        pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])]),
        words.counts + 1,
    )


def _encode_affixes(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode the first two and last two bytes of each token as integers."""
    data, offsets = strings_to_bytes(tokens)
    data, lengths = np.append(data, np.uint8(0)), np.diff(offsets)

    def get_byte(positions: np.ndarray, min_length: int) -> np.ndarray:
        return data.take(positions, mode="clip") * (lengths >= min_length).astype(
            np.int64
        )

    return get_byte(offsets[:-1], 1) << 8 | get_byte(offsets[:-1] + 1, 2), get_byte(
        offsets[1:] - 2, 2
    ) << 8 | get_byte(offsets[1:] - 1, 1)


def compute_shared_slots(tokens: pa.Array) -> np.ndarray:
    """Hash each token to a shared slot. The prefix selects the class and the suffix selects the slot within it."""
    prefixes, suffixes = _encode_affixes(tokens)
    return (
        DEDICATED_SLOTS
        + mix(prefixes) % (WIDTH - DEDICATED_SLOTS // WIDTH) * WIDTH
        + mix(suffixes) % WIDTH
    ).astype(np.int64)


def count_tokens(batches: Batches) -> Batches:
    """Yield the distinct tokens in each slice with their shared slots and counts."""
    for batch in slice_batches(batches, 2 * SLICE_BYTES):
        codes, tokens, _ = tokenize(batch["text"])
        yield pa.record_batch(
            {
                "token": tokens,
                "slot": compute_shared_slots(tokens),
                "count": np.bincount(codes),
            }
        )


def _repeat_across_width(values: np.ndarray) -> np.ndarray:
    """Repeat each value across a row of `WIDTH` columns. For rows this short, this is much faster than broadcasting."""
    return values.repeat(WIDTH).reshape(-1, WIDTH)


class ClassTree(NamedTuple):
    """The hierarchical softmax tree: the smoothed unigram `mass` of each branch and the outcome leading to each node.

    `leaves` holds the outcome of each frequent token, and `pools` holds the pooled outcome of each slot's other tokens.
    """

    mass: np.ndarray
    entries: np.ndarray
    leaves: np.ndarray
    pools: np.ndarray


def build_class_tree(
    tokens: pa.Array, counts: np.ndarray, slot_mass: np.ndarray, min_leaf_count: int
) -> ClassTree:
    """Build the class tree, giving each token seen at least `min_leaf_count` times its own outcome.

    `tokens` must be sorted by descending count. `slot_mass` is the mass of the full vocabulary grouped by
    `compute_shared_slots`. Subclasses form a Huffman tree so that common tokens need fewer softmax steps.
    """
    slots = compute_shared_slots(tokens)
    ranks = np.arange(len(tokens))
    has_own_leaf = (ranks < DEDICATED_SLOTS) | (counts >= min_leaf_count)
    pool_mass = slot_mass - np.bincount(
        slots[has_own_leaf], counts[has_own_leaf] + 1, WIDTH**2
    )
    slots[:DEDICATED_SLOTS] = ranks[:DEDICATED_SLOTS]
    # Item IDs are assigned to tokens first, then pools, then subclasses.
    slot_heaps = [
        [(pool_mass[slot], len(tokens) + slot)] if slot >= DEDICATED_SLOTS else []
        for slot in range(WIDTH**2)
    ]
    for rank in np.flatnonzero(has_own_leaf).tolist():
        slot_heaps[slots[rank]].append((float(counts[rank] + 1), rank))
    outcomes = [0] * (len(tokens) + WIDTH**2)
    mass = [0.0] * _FIRST_SUBCLASS_MEMBER
    for slot, heap in enumerate(slot_heaps):
        heapq.heapify(heap)
        while len(heap) > 1:
            children = [
                heapq.heappop(heap) for _ in range((len(heap) - 2) % (WIDTH - 1) + 2)
            ]
            for branch, (_, item_id) in enumerate(children):
                outcomes[item_id] = len(mass) + branch
            mass += [weight for weight, _ in children] + [0.0] * (WIDTH - len(children))
            heapq.heappush(heap, (sum(mass[-WIDTH:]), len(outcomes)))
            outcomes.append(0)
        for weight, item_id in heap:
            outcomes[item_id], mass[_FIRST_SLOT + slot] = _FIRST_SLOT + slot, weight
            mass[slot // WIDTH] += weight
    token_outcomes, pools, subclasses = np.split(
        np.array(outcomes), [len(tokens), len(tokens) + WIDTH**2]
    )
    entries = np.concatenate([np.arange(-1, WIDTH), subclasses])
    return ClassTree(
        np.reshape(mass, (-1, WIDTH)),
        entries,
        np.where(has_own_leaf, token_outcomes, pools[slots]),
        pools,
    )


class SoftmaxStep(NamedTuple):
    """One softmax for the tokens at positions `at`: unigram `shares`, weight `rows` per feature and target `branches`.

    Tasks receive exponentiated weights (`factors`), so the exponentials are computed once rather than per token.
    """

    at: np.ndarray | slice
    shares: np.ndarray
    rows: list[np.ndarray]
    branches: np.ndarray

    def _odds(self, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = self.shares * factors.take(self.rows[0], axis=0)
        for rows in self.rows[1:]:
            scores *= factors.take(rows, axis=0)
        return scores, scores @ np.ones(WIDTH, np.float32)

    def chances(self, factors: np.ndarray) -> np.ndarray:
        """Return the probability of every branch for each token."""
        scores, totals = self._odds(factors)
        scores *= _repeat_across_width(1 / totals)
        return scores

    def lifts(self, factors: np.ndarray) -> np.ndarray:
        """Return the ratio of the conditional probability to the unigram probability of each token's target branch."""
        (scores, totals), flat_indices = (
            self._odds(factors),
            np.arange(len(self.branches)) * WIDTH + self.branches,
        )
        return scores.take(flat_indices) / (totals * self.shares.take(flat_indices))


class MaxEntModel:
    """The frequent tokens in descending count order, their counts and the class tree. Weights are stored separately."""

    def __init__(
        self, tokens: pa.Array, counts: np.ndarray, class_tree: ClassTree
    ) -> None:
        self.index = StringIndex(tokens)
        self.counts = np.append(counts, 0)
        self._classes = class_tree
        self._shares = (
            class_tree.mass
            / np.maximum(class_tree.mass.sum(axis=1, keepdims=True), 1e-20)
        ).astype(np.float32)

    def read(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Tokenize the texts and look up the frequency rank of each distinct token, or -1 for rare tokens."""
        tokens = tokenize(texts)
        return tokens, self.index.find(tokens.vocabulary)

    def choices(
        self, tokens: TokenizedTexts, ranks: np.ndarray, region_size: int
    ) -> Iterator[SoftmaxStep]:
        """Yield the softmax steps on each token's path, in chunks. Each weight region has `region_size` rows."""
        prefixes, suffixes = _encode_affixes(tokens.vocabulary)
        vocab_leaves = self._classes.pools[compute_shared_slots(tokens.vocabulary)]
        vocab_leaves[ranks >= 0] = self._classes.leaves[ranks[ranks >= 0]]
        vocab_hashes = mix(
            np.where(
                (ranks >= 0) & (ranks < DEDICATED_CONTEXTS),
                -1 - ranks,
                1 + (prefixes << 16 | suffixes),
            )
        )
        hashes = vocab_hashes.take(tokens.codes)
        text_starts = lengths_to_offsets(tokens.counts)[:-1]
        history = {}
        for lag in range(1, max(map(max, FEATURES)) + 1):
            history[lag] = hashes = np.roll(hashes, 1)
            hashes[text_starts] = 0

        def build_step(
            positions: np.ndarray | slice,
            outcomes: np.ndarray,
            contexts: list[np.ndarray],
            first: int,
        ) -> SoftmaxStep:
            nodes = outcomes >> _WIDTH_BITS
            branches = outcomes & (WIDTH - 1)
            rows = [
                ((context + nodes) & (region_size - 1)) + region * region_size
                for region, context in enumerate(contexts, first)
            ]
            return SoftmaxStep(
                positions, self._shares.take(nodes, axis=0), rows, branches
            )

        for start in range(0, len(hashes), _TOKENS_PER_STEP):
            chunk = slice(start, start + _TOKENS_PER_STEP)
            contexts = [
                mix(sum(history[n][chunk] * (2 * n + 1) for n in lags)).view(np.int64)
                for lags in FEATURES
            ]
            outcomes = vocab_leaves.take(tokens.codes[chunk])
            while len(
                subclass_indices := np.flatnonzero(outcomes >= _FIRST_SUBCLASS_MEMBER)
            ):
                subclass_outcomes = outcomes.take(subclass_indices)
                yield build_step(
                    start + subclass_indices,
                    subclass_outcomes,
                    [contexts[0].take(subclass_indices)],
                    2 * len(FEATURES),
                )
                outcomes[subclass_indices] = self._classes.entries.take(
                    subclass_outcomes >> _WIDTH_BITS
                )
            yield build_step(chunk, outcomes, contexts, len(FEATURES))
            yield build_step(
                chunk, self._classes.entries.take(outcomes >> _WIDTH_BITS), contexts, 0
            )


def tally(shared: WorkerSingleton, factors: Broadcast, batches: Batches) -> Batches:
    """Compute the observed and expected counts for each weight over a partition's texts.

    Their difference is the gradient of the log-likelihood. Only visited rows are returned, grouped into blocks.
    """
    totals = np.zeros((2, *factors.value.shape))
    # Single precision is enough for one slice and halves the memory touched by the scatter-add.
    observed, expected = slice_totals = np.zeros(totals.shape, np.float32)
    for batch in slice_batches(batches, SLICE_BYTES):
        model = shared.get()
        for softmax in model.choices(
            *model.read(batch["text"]), len(observed) // NUM_REGIONS
        ):
            # View pairs of floats as complex numbers to halve the cost of the scatter-add.
            probabilities = softmax.chances(factors.value).view(np.complex64).ravel()
            for rows in softmax.rows:
                np.add.at(
                    observed.ravel(), rows * WIDTH + softmax.branches, np.float32(1)
                )
                flat_indices = (rows * (WIDTH // 2)).repeat(WIDTH // 2)
                flat_indices += _PAIR_COLUMNS[: len(flat_indices)]
                np.add.at(
                    expected.view(np.complex64).ravel(), flat_indices, probabilities
                )
        totals += slice_totals
        slice_totals[...] = 0
    block_starts = range(0, len(observed), _BLOCK_ROWS)
    yield from _encode_sparse_stats(
        (start, np.hstack(totals[:, start : start + _BLOCK_ROWS]))
        for start in block_starts
    )


def _encode_sparse_stats(blocks: Iterable[tuple[int, np.ndarray]]) -> Batches:
    for block_start, counts in blocks:
        visits = counts[:, :WIDTH].sum(axis=1)
        if len(rows := np.flatnonzero(visits)):
            entries = np.empty(len(rows), _GRADIENT_STATS_DTYPE)
            entries["row"], entries["visits"], entries["shares"] = (
                rows,
                visits[rows],
                counts[rows] / visits[rows, None],
            )
            yield pa.record_batch(
                {"first": [block_start], "tallies": [entries.tobytes()]}
            )


def _decode_sparse_stats(tallies: bytes) -> tuple[np.ndarray, np.ndarray]:
    entries = np.frombuffer(tallies, _GRADIENT_STATS_DTYPE)
    return (
        entries["row"].astype(np.int64),
        entries["shares"].astype(float) * entries["visits"][:, None],
    )


def add_tallies(batches: Batches) -> Batches:
    """Sum blocks with the same start row. Task memory is bounded by one full table, regardless of input size."""
    totals = defaultdict(lambda: np.zeros((_BLOCK_ROWS, 2 * WIDTH)))
    for batch in batches:
        for block_start, tallies in zip(
            batch["first"].to_pylist(), batch["tallies"], strict=True
        ):
            rows, counts = _decode_sparse_stats(tallies.as_buffer())
            totals[block_start][rows] += counts
    yield from _encode_sparse_stats(totals.items())


def step(weights: np.ndarray, evidence: np.ndarray, first: int, tallies: bytes) -> None:
    """Apply an iterative-scaling-style gradient update to a block of weights and accumulate their `evidence` in place.

    Updates are damped more for outcomes with higher observed or expected counts in earlier rounds.
    """
    rows, counts = _decode_sparse_stats(tallies)
    rows += first
    (observed, expected), regions = np.hsplit(counts, 2), rows[:, None] // (
        len(weights) // NUM_REGIONS
    )
    damping = np.take(PRIOR_COUNTS, regions) + MEMORY * evidence[rows]
    weights[rows] += np.take(STEP_SIZES, regions) * np.log1p(
        (observed - expected) / (expected + damping)
    )
    evidence[rows] += (observed + expected) / 2


def score(shared: WorkerSingleton, factors: Broadcast, texts: pa.Array) -> Columns:
    """Return each text's token count, frequent-token `log_counts`, log10 `gain` from context and `rare` tokens."""
    model = shared.get()
    tokens, ranks = model.read(texts)
    lifts = np.ones(len(tokens.codes))
    for softmax in model.choices(tokens, ranks, len(factors.value) // NUM_REGIONS):
        lifts[softmax.at] *= softmax.lifts(factors.value)
    offsets = lengths_to_offsets(tokens.counts)
    is_rare = (ranks < 0)[tokens.codes]
    return {
        "n_tokens": tokens.counts,
        "log_counts": np.add.reduceat(
            np.log10(model.counts[ranks] + 1)[tokens.codes], offsets[:-1]
        ),
        "gain": np.add.reduceat(np.log10(lifts), offsets[:-1]),
        "rare": to_list_array(
            tokens.vocabulary.take(tokens.codes[is_rare]), range_sums(is_rare, offsets)
        ),
    }
