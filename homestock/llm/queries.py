"""Jobs that run each operator with its production parameters over a full table in a corpus folder."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.llm.collocations import (
    count_phrases,
    score_collocations,
    select_top_collocations,
)
from homestock.llm.decontamination import flag_contaminated
from homestock.llm.exact_search import build_index
from homestock.llm.hard_negatives import mine_hard_negatives
from homestock.llm.language_id import identify_languages, train_language_profiles
from homestock.llm.language_model import score_texts, train_language_model
from homestock.llm.line_dedup import remove_repeated_lines
from homestock.llm.mixing import MixConfig, mix_sources
from homestock.llm.near_dedup import find_near_duplicates
from homestock.llm.quality import evaluate_quality, train_quality_model
from homestock.llm.substring_dedup import (
    max_span_word_count,
    remove_repeated_substrings,
)
from homestock.llm.token_store import BY_ID, TokenStore, write_tokens
from homestock.llm.toxicity import train_toxicity_model, score_toxicity
from homestock.sources.feeds import table_path
from homestock.storage.workspace import resolve_output_folder

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, most_epochs=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
# A passage has more than this many words. In prose that is over 200 bytes, but often below the removal threshold.
PASSAGE_WORDS, REPORTED_BYTES = 50, 200


def read_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `embeddings`."""
    return spark.read.parquet(table_path(source, table_name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of doc_id assigns the row to `fold`. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def write_token_store(
    docs: DataFrame,
    target: str | None = None,
    tokenizer_dir: str | None = None,
    order: Sequence[str] = BY_ID,
) -> TokenStore:
    """Write a token store with the production tokenizer, loaded from $TOKENIZER_DIR by default."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return write_tokens(
        docs,
        resolve_output_folder(docs.sparkSession, target, "tokens"),
        tokenizer_path,
        EOS_TOKEN_ID,
        order,
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove runs of lines (at least three lines or 50 words) that already occurred earlier in the corpus."""
    cleaned = remove_repeated_lines(read_table(spark, source))
    return cleaned.selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "text",
    )


def text_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Return each text's log10 probability under a language model trained on six sevenths of the corpus."""
    docs = read_table(spark, source)
    is_held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each text's language using profiles trained on two thirds of the corpus."""
    docs = read_table(spark, source)
    is_held_out = in_fold(3, 1)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and report which passages occur and where."""
    flagged = flag_contaminated(
        read_table(spark, source), read_table(spark, source, "benchmark")
    )
    return flagged.selectExpr(
        "doc_id", "contaminated", "bigint(size(overlaps)) AS n_overlaps", "overlaps"
    )


def stored_tokens(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all texts to a token store, then read back each document's location and checksum."""
    return write_token_store(
        read_table(spark, source), target, tokenizer_dir
    ).documents(with_ids=False)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each text's rule metrics and whether it passes both the rules and a model trained on the labels."""
    docs = read_table(spark, source)
    evaluated = evaluate_quality(
        docs, train_quality_model(docs, read_table(spark, source, "labels"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "probability"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    return mix_sources(read_table(spark, source), DEFAULT_MIX_CONFIG).usage()


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% Jaccard similarity of three-word shingles."""
    return find_near_duplicates(read_table(spark, source), shingle_words=3, percent=85)


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes, and return removal statistics and a digest of the remainder.

    Shorter repeats of at least 200 bytes are kept but reported: the bytes they cover, the longest span in bytes and
    in words, and whether that span is a passage of over 50 words.
    """
    deduplicated = remove_repeated_substrings(
        read_table(spark, source), shortest_reported=REPORTED_BYTES
    )
    return deduplicated.withColumn(
        "repeat_words", max_span_word_count("repeated_spans")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "aggregate(repeated_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_repeated",
        "coalesce(array_max(transform(repeated_spans, span -> span.stop - span.start)), 0) AS longest_repeat",
        "repeat_words AS longest_repeat_words",
        f"repeat_words > {PASSAGE_WORDS} AS has_repeated_passage",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each text's toxicity probability from a model trained on four fifths of the labels."""
    docs = read_table(spark, source)
    is_held_out = in_fold(5, 0)
    scored = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, source, "labels").filter(~is_held_out)
        ),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "evidence"
    )


def top_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of up to five words seen at least 100 times."""
    return select_top_collocations(
        score_collocations(count_phrases(read_table(spark, source)))
    )


def nearest_vectors(
    spark: SparkSession, source: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the exact top `k` other vectors by inner product for each embedding whose id is divisible by `every`."""
    embeddings = read_table(spark, source, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % every == 0), k
    )


def hard_negatives(spark: SparkSession, source: str, every: int = 100) -> DataFrame:
    """For each embedding whose id is divisible by `every`, mine five positives and ten hard negatives for each."""
    return mine_hard_negatives(
        read_table(spark, source, "embeddings"), F.col("vec_id") % every == 0
    )
