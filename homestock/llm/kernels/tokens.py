"""Tokenize texts and pack the token ids into segments of directly addressable codes (DACs)."""

from __future__ import annotations

import json
import re
import zlib
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tokenizers import Tokenizer

from homestock.kernels.arrays import lengths_to_offsets
from homestock.llm.kernels import codes
from homestock.llm.kernels.lookup import MemoizedFunction, WorkerSingleton
from homestock.llm.kernels.text import (
    MEGABYTE,
    Batches,
    to_list_array,
    strings_to_bytes,
    slices_by_bytes,
    find_run_starts,
    slice_batches,
    bytes_to_strings,
)

SEGMENT_TEXT_BYTES = MEGABYTE // 4
# Sentinel `part` value: use the task's partition id as the part number.
PARTITION_BY_TASK = -1

# UTF-8 lead bytes of all possible whitespace characters: ASCII control characters, space, and some Unicode ranges.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class TokenEncoder:
    """Encode texts to the same ids as the `tokenizers` library, without adding special tokens.

    As in the library, a special token's string in a text is encoded as that token unless `specials_as_text` is set.

    A plain byte-level BPE never merges across the last space or newline before a word. For these tokenizers, texts
    without special tokens are split there and each distinct piece is encoded once. All other texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = specials_as_text
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = (
            ""
            if specials_as_text
            else "|".join(re.escape(token.content) for token in added_tokens)
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_pieces = None
        if _is_plain_byte_level(json.loads(tokenizer_json)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._known_pieces = MemoizedFunction(self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._known_pieces is None:
            return self._encode_each(texts)
        data, offsets = strings_to_bytes(texts)
        is_split = np.append((data == 0x20) | (data == 0x0A), False)
        is_split[offsets - 1] = is_split[offsets] = False
        if self._specials:
            for row in np.flatnonzero(pc.match_substring_regex(texts, self._specials)):
                is_split[offsets[row] : offsets[row + 1]] = False
        splits = np.flatnonzero(is_split)
        splits = splits[~_MAY_START_SPACE[data[splits + 1]]]
        # A text's first piece (its head) lacks the leading whitespace that makes other pieces safe to concatenate.
        insert_at = np.searchsorted(splits, offsets)
        pieces = bytes_to_strings(data, np.insert(splits, insert_at, offsets))
        head_indices = insert_at + np.arange(len(offsets))
        is_head = np.zeros(len(pieces), bool)
        is_head[head_indices[:-1]] = True
        tail_pieces = pc.dictionary_encode(pieces.filter(~is_head))
        encoded = pa.concat_arrays(
            [
                self._encode_each(pieces.filter(is_head)),
                self._known_pieces(tail_pieces.dictionary),
            ]
        )
        ids = encoded.take(
            np.insert(
                np.asarray(tail_pieces.indices) + len(texts),
                insert_at[:-1],
                np.arange(len(texts)),
            )
        )
        return pa.ListArray.from_arrays(ids.offsets.take(head_indices), ids.values)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        # Single-text batches limit the library to the one core allocated to the task.
        batches = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(batches)],
            pa.list_(pa.uint32()),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in concatenated chunks, then split the ids by piece using each token's byte length."""
        data, offsets = strings_to_bytes(pieces)
        chunk_starts = [rows.start for rows in slices_by_bytes(pieces, MEGABYTE // 64)]
        ids = self._encode_each(
            bytes_to_strings(data, offsets[[*chunk_starts, len(pieces)]])
        ).values
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[np.asarray(ids)]), offsets
                )
            ),
        )


def _is_plain_byte_level(config: dict[str, Any]) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
    )


def write_segments(encoder: WorkerSingleton, end_id: int, batches: Batches) -> Batches:
    """Encode a task's ordered documents into segments, each with the `offset` of its first token within its `part`."""
    part = offset = None
    for batch in _split_batches_by_part(slice_batches(batches, 2 * MEGABYTE)):
        if part != batch["part"][0].as_py():
            part, offset = batch["part"][0].as_py(), 0
        part_id = TaskContext.get().partitionId() if part == PARTITION_BY_TASK else part
        encoded = encoder.get().encode(batch["text"])
        for rows in slices_by_bytes(batch["text"], SEGMENT_TEXT_BYTES):
            lengths = np.asarray(pc.list_value_length(encoded[rows]), np.int64)
            ids = np.insert(
                np.asarray(encoded[rows].flatten()), np.cumsum(lengths), end_id
            )
            doc_columns = {
                "doc_ids": to_list_array(batch["doc_id"][rows], [len(lengths)]),
                "lengths": [lengths + 1],
            }
            position_columns = {
                "part": [part_id],
                "offset": [offset],
                "n_tokens": [len(ids)],
            }
            yield pa.record_batch(position_columns | doc_columns | _encode_segment(ids))
            offset += len(ids)


def _split_batches_by_part(batches: Batches) -> Batches:
    for batch in batches:
        starts = find_run_starts(np.asarray(batch["part"])).tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def _encode_segment(ids: np.ndarray) -> dict[str, list]:
    """Return a segment's distinct ids by descending frequency, and each token's rank as a variable-length code."""
    counts = np.bincount(ids)
    alphabet = np.flatnonzero(counts)
    alphabet = alphabet[np.argsort(-counts[alphabet], kind="stable")]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[alphabet] = np.arange(len(alphabet))
    return {
        "alphabet": [alphabet.astype("<u4").tobytes()],
        "levels": [codes.encode(ranks.take(ids))],
    }


def read_segments(with_ids: bool, batches: Batches) -> Batches:
    """Decode segments back into documents. Each segment's `start` is the position of its first token."""
    for segment in (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        ids = np.frombuffer(segment["alphabet"], "<u4").take(
            codes.decode(segment["levels"], segment["n_tokens"])
        )
        offsets = lengths_to_offsets(segment["lengths"])
        doc_columns = {
            "doc_id": pa.array(segment["doc_ids"], pa.int64()),
            "start": segment["start"] + offsets[:-1],
            "n_tokens": segment["lengths"],
            "ids_crc32": [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ],
        }
        if with_ids:
            doc_columns["ids"] = to_list_array(ids.astype(np.int32), np.diff(offsets))
        yield pa.record_batch(doc_columns)


def read_tokens(batches: Batches) -> Batches:
    """Look up the token ids at each segment's `positions` without decoding the whole segment."""
    for segment in (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        positions = np.array(segment["positions"])
        ids = np.frombuffer(segment["alphabet"], "<u4")[
            codes.decode_at(segment["levels"], positions - segment["start"])
        ]
        yield pa.record_batch({"position": positions, "token_id": ids.astype(np.int32)})
