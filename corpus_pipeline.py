"""Five-stage pipeline that turns raw documents into a token id store.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. Every stage except
the last preserves its input schema, and all of them accept empty input. Text is never truncated: a task loads a very
long document in full, using roughly 20 times its size in memory.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.llm.decontamination import flag_contaminated
from homestock.llm.language_id import identify_languages, train_language_profiles
from homestock.llm.mixing import mix_sources
from homestock.llm.near_dedup import drop_near_duplicates
from homestock.llm.queries import DEFAULT_MIX_CONFIG, read_table, write_token_store
from homestock.llm.token_store import AS_GIVEN
from homestock.storage.files import TemporaryFolder
from homestock.storage.workspace import intermediates, get_checkpoint_dir

MIN_LANGUAGE_SCORE = 0.65

log = logging.getLogger(__name__)


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the full row into a `columns` struct so outputs cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("columns"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows confidently identified as any language present in `lang`, regardless of their own label.

    Rows whose text is null or has no letters are dropped. Duplicate rows and ids are evaluated independently. If no
    row has a `lang`, no profiles can be trained, so all remaining rows are kept and a warning is logged.
    """
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        log.warning(
            "no document names its language, so none is rejected for being in another"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(_pack_input_columns(docs), profiles)
    return identified_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        "columns.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Rows with no words or a null id are retained."""
    return drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a passage from the `benchmark` table.

    Null and empty texts are kept. Duplicate rows and rows with null or duplicate ids are evaluated independently.
    """
    flagged_df = flag_contaminated(
        _pack_input_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("columns.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows until each source reaches its target share of words, then shuffle them.

    Rows are returned in training order. Rows with no words are dropped, and a null source is treated as a separate
    source. Rows with the same id, text and source are all counted, but are output as copies of a single one of them,
    even if their other columns differ.
    """
    return mix_sources(docs, DEFAULT_MIX_CONFIG).documents(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write each row's token ids in input order and return its position and checksum as read back from the store.

    Duplicate rows and null ids are written normally. A null or empty text produces only the end-of-document token.
    """
    return write_token_store(docs, target, order=AS_GIVEN).documents(with_ids=False)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_overlaps),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on `documents`, write the token store to `target`, and return the final stage's output.

    Each stage's output is checkpointed to shared storage, so losing an executor only reruns its active tasks. The
    previous checkpoint and the stage's intermediate tables are then deleted. Without a `target`, the store is
    temporary and lasts for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir)
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = TemporaryFolder(spark, get_checkpoint_dir(spark), name)
        with intermediates():
            result_df = (
                partial(stage, target=target) if stage is write_token_ids else stage
            )(spark, docs, sf_dir)
            result_df.write.mode("append").parquet(checkpoint.uri)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = spark.read.schema(result_df.schema).parquet(checkpoint.uri)
        previous_checkpoint = checkpoint
    return docs
