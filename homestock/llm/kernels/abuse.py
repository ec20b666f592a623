"""Kernels that match lexicon terms in texts and weight each match by its context."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homestock.kernels.arrays import lengths_to_offsets
from homestock.llm.kernels.lexicon import NUM_DISTANCES, MASK_CHAR, Trie
from homestock.llm.kernels.lookup import MemoizedFunction, WorkerSingleton
from homestock.llm.kernels.text import (
    MEGABYTE,
    Batches,
    Columns,
    TokenizedTexts,
    apply_sliced,
    to_list_array,
    strings_to_bytes,
    find_run_starts,
    slice_batches,
    split_words,
    bytes_to_strings,
)

SLICE_BYTES = 4 * MEGABYTE
MATCH_SCHEMA = """
    n_tokens long, evidence double,
    matches array<struct<position: long, word: string, term: string, distance: int, weight: double, context: double>>
"""
# Context window sizes for cue words and quotation marks, in tokens on each side of a match.
CUE_WINDOW = 5
QUOTE_WINDOW = 20
# Term weight multipliers by context type. ADDRESSED applies only outside quotations and reported speech.
QUOTED, REPORTED, ADDRESSED = 0.15, 0.4, 2.0

# Cue words for reported or discussed speech and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = """
    said says wrote writes called quote quoted quoting word term slur insult
    sagte schrieb nannte zitat wort begriff
    disait écrit cité mot terme
    dijo escribió llamó cita palabra término
""".split()
ADDRESSING_WORDS = """
    you your yours yourself
    du dich dir dein deine
    tu toi vous votre
    tú eres usted ustedes
""".split()

_QUOTE_MARK_PATTERN = '["“”„«»]'
# Single quotes count as a quotation only when paired around words. Inside a word they are apostrophes.
_SINGLE_QUOTED_PATTERN = (
    r"(^|[^\pL\pN])['‘‚‹](\pL(?:[^'‘’‹›\n]|['’]\pL)*)['’‘›]([^\pL\pN]|$)"
)
_INVISIBLE_CHAR_PATTERN = r"\p{Cf}"
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
# Symbols that may mask a letter when they appear between letters.
_IS_MASK_CHAR = np.isin(np.arange(256), list(b"*!#"))
_PUNCTUATION = b"!#%&'()*+,-./:;<=>?[\\]^_`{|}~"
_LEET_SUBSTITUTIONS = b"@$013457", b"asoieast"
_BYTE_TRANSLATION_TABLE = np.frombuffer(
    bytes.maketrans(
        _PUNCTUATION + _LEET_SUBSTITUTIONS[0],
        b" " * len(_PUNCTUATION) + _LEET_SUBSTITUTIONS[1],
    ),
    np.uint8,
)


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, normalizing leetspeak and emitting quotation marks as separate tokens.

    Any Unicode whitespace, punctuation or symbol ends a word, except that a masking symbol or invisible character
    inside a word is replaced with `MASK_CHAR`.
    """
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _SINGLE_QUOTED_PATTERN, r'\1"\2"\3'
    )
    for pattern, replacement in (
        (_QUOTE_MARK_PATTERN, ' " '),
        (_INVISIBLE_CHAR_PATTERN, MASK_CHAR),
        (_NON_ASCII_SEPARATOR_PATTERN, " "),
    ):
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    data, offsets = strings_to_bytes(texts)
    normalized = _BYTE_TRANSLATION_TABLE.take(data)
    normalized[
        _find_intraword_symbols(
            np.flatnonzero(_IS_MASK_CHAR.take(data)), normalized, offsets
        )
    ] = ord(MASK_CHAR)
    return split_words(bytes_to_strings(normalized, offsets))


def _find_intraword_symbols(
    positions: np.ndarray, normalized: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the symbol positions whose run has a letter on both sides within the same text."""
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    run_lengths = np.diff(run_starts, append=len(positions))
    neighbors = np.stack(
        [positions[run_starts] - 1, positions[run_starts] + run_lengths]
    )
    (text_before, text_after), neighbor_bytes = np.searchsorted(
        offsets, neighbors, "right"
    ), normalized.take(neighbors, mode="clip")
    return positions[
        np.repeat(
            (text_before == text_after) & (neighbor_bytes > ord(" ")).all(axis=0),
            run_lengths,
        )
    ]


def count_words(batches: Batches) -> Batches:
    """Yield each word's document frequency in clean texts, and one row for each toxic text that contains it.

    In the rows for toxic texts, `context` is a hash of the tokens around the word's first occurrence.
    """
    for batch in slice_batches(batches, SLICE_BYTES):
        tokens = tokenize(batch["text"])
        rows = tokens.rows()
        offsets = lengths_to_offsets(tokens.counts)
        first_positions = np.unique(rows << 32 | tokens.codes, return_index=True)[1]
        is_toxic = np.asarray(batch["label"])[rows[first_positions]] == 1
        codes, counts = np.unique(
            tokens.codes[first_positions[~is_toxic]], return_counts=True
        )
        contexts = pa.nulls(len(codes), pa.int64())
        yield pa.record_batch(
            {
                "word": tokens.vocabulary.take(codes),
                "context": contexts,
                "clean": counts,
            }
        )
        positions = first_positions[is_toxic]
        prefix_sums = np.cumulative_sum(tokens.hashes(), include_initial=True)
        starts, stops = _context_window_bounds(
            positions, rows[positions], offsets, CUE_WINDOW
        )
        contexts = (prefix_sums[stops] - prefix_sums[starts]).view(np.int64)
        zero_counts = np.zeros(len(positions), np.int64)
        yield pa.record_batch(
            {
                "word": tokens.vocabulary.take(tokens.codes[positions]),
                "context": contexts,
                "clean": zero_counts,
            }
        )


def _context_window_bounds(
    positions: np.ndarray, rows: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open token range within `radius` of each position, clipped to the containing text."""
    return np.maximum(positions - radius, offsets[rows]), np.minimum(
        positions + radius + 1, offsets[rows + 1]
    )


class LexiconMatcher:
    """Fuzzy lexicon matcher with a weight for each term and edit distance. Lookups are cached by word."""

    def __init__(
        self, terms: Sequence[str], weights: np.ndarray, harmless: Sequence[str]
    ) -> None:
        self._trie = Trie(terms)
        self._exempt = pa.array(harmless, pa.string())
        self.terms = pa.array(terms, pa.string())
        self.weights = weights
        self.nearest = MemoizedFunction(self._search)

    def _search(self, words: pa.Array) -> pa.Array:
        """Return the encoded nearest term for each word, or -1 if it has no match or is allowlisted.

        An unmatched word containing `MASK_CHAR` may be several joined words, so each part is tried as an exact match.
        """
        nearest = self._trie.nearest(words)
        unmatched_masked = np.flatnonzero(
            (nearest < 0) & np.asarray(pc.match_substring(words, MASK_CHAR))
        )
        parts = pc.split_pattern(words.take(unmatched_masked), MASK_CHAR)
        part_matches = self._trie.nearest(parts.flatten())
        exact_matches = np.where(part_matches % NUM_DISTANCES == 0, part_matches, -1)
        np.maximum.at(
            nearest,
            unmatched_masked[np.asarray(parts.value_parent_indices())],
            exact_matches,
        )
        return pc.if_else(pc.is_in(words, self._exempt), -1, nearest).cast(pa.int32())


def find_terms(shared: WorkerSingleton, texts: pa.Array) -> Columns:
    """Return each text's token count, `matches` and `evidence`, the sum of weight times context over its matches."""
    matcher, tokens = shared.get(), tokenize(texts)
    nearest = np.asarray(matcher.nearest(tokens.vocabulary))[tokens.codes]
    positions = np.flatnonzero(nearest >= 0)
    term_ids, distances = np.divmod(nearest[positions], NUM_DISTANCES)
    match_fields = {
        "term": matcher.terms.take(term_ids),
        "distance": distances,
        "weight": matcher.weights[term_ids, distances],
    }
    return _build_match_columns(tokens, positions, match_fields)


def distinct_words(texts: pa.Array) -> Columns:
    """Return the distinct `words` of each text."""
    tokens = tokenize(texts)
    rows, codes = np.divmod(np.unique(tokens.rows() << 32 | tokens.codes), 1 << 32)
    return {
        "words": to_list_array(
            tokens.vocabulary.take(codes), np.bincount(rows, minlength=len(texts))
        )
    }


def find_listed_terms(texts: pa.Array, listed: pa.Array) -> pa.Array:
    """Like `find_terms`, but use each text's precomputed list of (word, term, distance, weight) matches."""
    entries = listed.flatten()

    def match_slice(text_slice: pa.Array) -> Columns:
        tokens = tokenize(text_slice)
        entry_indices = np.asarray(
            pc.index_in(tokens.vocabulary, entries.field("word")).fill_null(-1)
        )[tokens.codes]
        positions = np.flatnonzero(entry_indices >= 0)
        matched_entries = entries.take(entry_indices[positions])
        return _build_match_columns(
            tokens,
            positions,
            {
                name: matched_entries.field(name)
                for name in ("term", "distance", "weight")
            },
        )

    return apply_sliced(match_slice, SLICE_BYTES, texts)


def _build_match_columns(
    tokens: TokenizedTexts, positions: np.ndarray, match_fields: Columns
) -> Columns:
    """Build the per-text output columns from the matches at `positions` in the flattened token array."""
    offsets = lengths_to_offsets(tokens.counts)
    num_texts = len(tokens.counts)
    rows = np.searchsorted(offsets, positions, "right") - 1
    matches = {
        "position": positions - offsets[rows],
        "word": tokens.vocabulary.take(tokens.codes[positions]),
        **match_fields,
        "context": _compute_context_scores(tokens, positions, rows, offsets),
    }
    return {
        "n_tokens": tokens.counts,
        "evidence": np.bincount(
            rows, np.asarray(match_fields["weight"]) * matches["context"], num_texts
        ).astype(float),
        "matches": to_list_array(
            pa.record_batch(matches).to_struct_array(),
            np.bincount(rows, minlength=num_texts),
        ),
    }


def _compute_context_scores(
    tokens: TokenizedTexts, positions: np.ndarray, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    def count_cues(cues: Sequence[str], *boundaries: np.ndarray) -> np.ndarray:
        """Count the occurrences of `cues` between each pair of consecutive boundaries."""
        cue_positions = np.flatnonzero(
            np.asarray(pc.is_in(tokens.vocabulary, pa.array(cues)))[tokens.codes]
        )
        return np.diff(np.searchsorted(cue_positions, boundaries), axis=0)

    starts, stops = _context_window_bounds(positions, rows, offsets, QUOTE_WINDOW)
    quotes_before_window, quotes_before, quotes_after = count_cues(
        ['"'], offsets[rows], starts, positions, stops
    )
    is_quoted = (
        ((quotes_before_window + quotes_before) % 2 == 1)
        & (quotes_before > 0)
        & (quotes_after > 0)
    )
    starts, stops = _context_window_bounds(positions, rows, offsets, CUE_WINDOW)
    is_reported = count_cues(REPORTING_WORDS, starts, positions)[0] > 0
    is_addressed = (
        (count_cues(ADDRESSING_WORDS, starts, stops)[0] > 0) & ~is_quoted & ~is_reported
    )
    return QUOTED**is_quoted * REPORTED**is_reported * ADDRESSED**is_addressed
