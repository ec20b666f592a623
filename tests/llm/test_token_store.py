"""Round-trip tests for directly addressable codes and the token store."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homestock.llm import queries
from homestock.llm.kernels import codes
from homestock.llm.kernels.tokens import TokenEncoder
from homestock.llm.token_store import AS_GIVEN, TokenStore, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    random_text,
    read_sample_rows,
)
from tests.support import configured, make_df, collect_sorted_tuples


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32), min_size=1, max_size=40), st.integers(1, 60))
def test_codes_round_trip_with_bulk_and_random_access_decoding(bit_lengths, repeats):
    rng = random.Random(repeats)
    values = np.array(
        [rng.getrandbits(bits) for bits in bit_lengths * repeats], np.uint32
    )
    levels = codes.encode(values)
    np.testing.assert_array_equal(codes.decode(levels, len(values)), values)
    np.testing.assert_array_equal(
        codes.decode_at(levels, np.arange(len(values))[::-1]), values[::-1]
    )


def test_encode_returns_expected_levels_for_known_input():
    first_level, second_level = codes.encode(np.array([5, 0x301, 7, 0x1FF], np.uint32))
    assert first_level == {
        "chunks": bytes([5, 1, 7, 255]),
        "continues": bytes([0b1010] + 63 * [0]),
        "ranks": bytes(4),
    }
    assert second_level == {"chunks": bytes([0b01_11]), "continues": b"", "ranks": b""}


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_mixed_whitespace(name):
    rng = random.Random(0)
    encoder = TokenEncoder(get_tokenizer_path(name).read_text("utf-8"))
    fragments = [
        *" \n \n\t\r\x0b\x1c\x85\xa0 　 .7é漢🙂€\x00",
        "'s",
        "'ll",
        "word",
        "The",
        "<|endoftext|>",
    ]
    for _ in range(2):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            texts, name
        )


def test_sample_corpus_round_trips_in_under_two_bytes_per_token(
    spark, corpus, tmp_path
):
    rows = sorted(read_sample_rows(corpus), key=lambda row: row["doc_id"])
    encoded = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(row["text"] for row in rows)
    ]
    stream = np.concatenate(encoded)
    offsets = np.cumsum([0, *map(len, encoded)])
    expected = [
        (row["doc_id"], offsets[n], len(encoded[n]), zlib.crc32(encoded[n]))
        for n, row in enumerate(rows)
    ]
    assert (
        collect_sorted_tuples(queries.stored_tokens(spark, corpus, str(tmp_path)))
        == expected
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 1.6 * len(
        stream
    )

    positions = [
        -1,
        0,
        0,
        len(stream) - 1,
        len(stream),
        None,
        *random.Random(0).sample(range(len(stream)), 500),
    ]
    tokens_df = TokenStore(spark, str(tmp_path)).tokens_at(
        make_df(spark, "position bigint", [(p,) for p in positions])
    )
    assert collect_sorted_tuples(tokens_df) == sorted(
        {(p, stream[p]) for p in positions if p in range(len(stream))}
    )


def test_edge_case_and_very_long_texts_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 60_000), "<|endoftext|>"]
    store = write_tokens(
        make_numbered_documents(spark, texts),
        str(tmp_path),
        get_tokenizer_path(),
        end_id=70_000,
    )
    expected = [(n, [*ids, 70_000]) for n, ids in enumerate(reference_token_ids(texts))]
    assert collect_sorted_tuples(store.documents(), "doc_id", "ids") == expected


def test_null_ids_sort_first_and_duplicate_rows_are_preserved(spark, tmp_path):
    docs_df = documents(spark, [(5, "a"), (5, "a"), (None, None), (-1, "")])
    store = write_tokens(docs_df, str(tmp_path), get_tokenizer_path(), 2)
    assert collect_sorted_tuples(store.documents(), "start", "doc_id", "n_tokens") == [
        (0, None, 1),
        (1, -1, 1),
        (2, 5, 2),
        (4, 5, 2),
    ]


def test_special_tokens_are_parsed_unless_specials_as_text_is_set():
    texts = pa.array(["a <|endoftext|> b"])
    tokenizer_json = get_tokenizer_path().read_text("utf-8")
    assert TokenEncoder(tokenizer_json).encode(texts).to_pylist() == [
        [64, 220, 50256, 275]
    ]
    assert (
        len(TokenEncoder(tokenizer_json, specials_as_text=True).encode(texts)[0]) == 9
    )


def test_store_supports_custom_sort_keys(spark, tmp_path):
    docs_df = make_numbered_documents(spark, list("abcdef")).withColumns(
        {"shard": F.col("doc_id") % 2, "position": -F.col("doc_id")}
    )
    store = write_tokens(
        docs_df, str(tmp_path), get_tokenizer_path(), 2, order=["shard", "position"]
    )
    assert collect_sorted_tuples(store.documents(), "start", "doc_id") == list(
        zip(range(0, 12, 2), [4, 2, 0, 5, 3, 1], strict=True)
    )


@pytest.mark.parametrize(
    "split_bytes", [20_000, 10**9], ids=["files are split", "files share a task"]
)
def test_preserves_row_order_regardless_of_input_partitioning(
    spark, tmp_path, split_bytes
):
    texts = [random_text(n, 1 + (600 - n) // 10) for n in range(600)]
    sorted_df = (
        make_numbered_documents(spark, texts)
        .repartitionByRange(5, F.desc("doc_id"))
        .sortWithinPartitions(F.desc("doc_id"))
    )
    sorted_df.write.option("parquet.block.size", 5000).parquet(f"{tmp_path}/docs")
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": 1,
        },
    ):
        store = write_tokens(
            spark.read.parquet(f"{tmp_path}/docs"),
            f"{tmp_path}/ids",
            get_tokenizer_path(),
            2,
            AS_GIVEN,
        )
    rows = collect_sorted_tuples(store.documents(), "start", "ids")
    assert [ids[:-1] for _, ids in rows] == reference_token_ids(texts[::-1])
    assert [start for start, _ in rows] == np.cumsum(
        [0, *(len(ids) for _, ids in rows[:-1])]
    ).tolist()


def test_empty_input_creates_empty_store_that_is_not_overwritten(spark, tmp_path):
    assert (
        write_tokens(documents(spark, []), str(tmp_path), get_tokenizer_path(), 2)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            make_numbered_documents(spark, ["a"]),
            str(tmp_path),
            get_tokenizer_path(),
            2,
        )
