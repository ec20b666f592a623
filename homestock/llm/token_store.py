"""Token id storage using directly addressable codes, which are smaller than fixed-width ids but allow random access.

A store is a folder with two tables. `segments` holds runs of whole documents: their ids and lengths, the `alphabet` of
their token ids in descending frequency, and the `levels` in which `kernels.codes` encodes each token's alphabet index.
It is uncompressed Parquet, used only as a container that Spark commits safely on any file system. `parts` holds the
global stream offset of each write task's segments. It is written last, so an incomplete store cannot be opened.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestock.llm.corpus import map_text_batches, exclusive_cumsum, sanitized_text
from homestock.llm.kernels import tokens
from homestock.llm.kernels.lookup import WorkerSingleton
from homestock.operators.skew import prefilter
from homestock.storage.workspace import materialize

BY_ID, AS_GIVEN = ("doc_id",), ()

_SEGMENT_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, alphabet binary, "
    "levels array<struct<chunks: binary, continues: binary, ranks: binary>>"
)
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "8",
}
_PAGE_TOKENS = 1 << 16
# The part id of a file split has the file number in its high bits and the split's byte offset in this many low bits.
_SPLIT_BITS = 40


class TokenStore:
    """Reader for a store written by `write_tokens`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        # Safe to broadcast: one row per write task, regardless of corpus size.
        parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))
        segments = (
            spark.read.schema(_SEGMENT_SCHEMA)
            .parquet(f"{folder}/segments")
            .join(parts, "part")
        )
        self._segments = segments.withColumn("start", F.expr("part_start + offset"))

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode all documents, returning doc_id, stream offset `start`, n_tokens, ids_crc32 and optionally `ids`.

        The checksum is computed over the ids as little-endian unsigned 32-bit integers.
        """
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
            ", ids array<int>" if with_ids else ""
        )
        return self._segments.mapInArrow(
            partial(tokens.read_segments, with_ids), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each distinct in-range `position` without decoding any other tokens.

        Positions are located using only segment sizes. Codes are read only from parts containing a requested position.
        """
        page_range_expr = f"sequence(start div {_PAGE_TOKENS}, (start + n_tokens - 1) div {_PAGE_TOKENS})"
        pages = self._segments.selectExpr(
            "part", "start", "n_tokens", f"explode({page_range_expr}) AS page"
        )
        requested_positions = positions.selectExpr(
            "bigint(position) AS position", f"position div {_PAGE_TOKENS} AS page"
        )
        matched_positions = requested_positions.join(pages, "page").filter(
            "position >= start AND position < start + n_tokens"
        )
        requests = matched_positions.groupBy("part", "start").agg(
            F.collect_set("position").alias("positions")
        )
        requests = materialize(requests, "token-requests")
        part_ids = [
            part_id for (part_id,) in requests.select("part").distinct().collect()
        ]
        segments = prefilter(
            self._segments.filter(F.col("part").isin(part_ids)),
            requests.select("start"),
        )
        requested_segments = segments.join(requests, "start").select(
            "start", "alphabet", "levels", "positions"
        )
        return requested_segments.mapInArrow(
            tokens.read_tokens, "position long, token_id int"
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    order: Sequence[str] = BY_ID,
    specials_as_text: bool = False,
) -> TokenStore:
    """Tokenize each text in full, append `end_id`, and write the ids to a new folder in ascending `order`.

    `AS_GIVEN` avoids shuffling the texts: file-based input keeps its file and row order, and other input keeps its
    partition order. `tokenizer_file` is a definition for the tokenizers library and is broadcast to the executors.
    Special token strings in a text are encoded as special tokens unless `specials_as_text` is set.

    Null or empty text produces only the end id. Every row is written: null keys sort first, and ties are broken by a
    hash of the text. Empty input gives an empty store. An existing store is never overwritten. Each text is loaded
    fully into its task's memory, using about 20x its size.
    """
    spark = docs.sparkSession
    encoder = WorkerSingleton(
        spark.sparkContext,
        tokens.TokenEncoder,
        Path(tokenizer_file).read_text("utf-8"),
        specials_as_text,
    )
    ordered_texts = _sort_texts(docs, order) if order else _preserve_input_order(docs)
    segments = map_text_batches(
        ordered_texts, partial(tokens.write_segments, encoder, end_id), _SEGMENT_SCHEMA
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/segments")
    written_segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")
    part_sizes = written_segments.groupBy("part").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    part_sizes.select(
        "part", exclusive_cumsum("n_tokens", [], ["part"]).alias("part_start")
    ).write.parquet(f"{folder}/parts")
    return TokenStore(spark, folder)


def _select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def _assign_parts_by_task(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", "text", F.lit(tokens.PARTITION_BY_TASK).alias("part"))


def _sort_texts(docs: DataFrame, order: Sequence[str]) -> DataFrame:
    texts = _select_texts(
        docs, *(F.col(name).alias(f"key_{i}") for i, name in enumerate(order))
    )
    sort_keys = [*texts.columns[2:], F.xxhash64("text"), "doc_id"]
    return _assign_parts_by_task(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )


def _preserve_input_order(docs: DataFrame) -> DataFrame:
    """Assign part ids in input order, using file names where available because Spark assigns files to tasks by size."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return _assign_parts_by_task(_select_texts(docs))
    texts = _select_texts(
        docs,
        metadata["file_path"].alias("file"),
        metadata["file_block_start"].alias("first_byte"),
    )
    # The window sees only one row per file. Sort by length first, since part file numbers can exceed five digits.
    file_window = Window.orderBy(F.length("file"), "file")
    files = (
        texts.select("file")
        .distinct()
        .withColumn("number", F.row_number().over(file_window).cast("long"))
    )
    part_id = F.shiftleft("number", _SPLIT_BITS) + F.col("first_byte")
    return texts.join(F.broadcast(files), "file").select(
        "doc_id", "text", part_id.alias("part")
    )
