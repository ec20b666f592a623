"""Exact top-k search by inner product over a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

The index stores the most significant bits of each attribute as bitmaps. A query's weighted sum over all attributes is
computed on these with bitwise adders, 64 rows at a time, and the top rows are selected starting from the most
significant slice of the sum. Only those rows, plus boundary rows that could outrank them through truncated bits or
ties, are then scored exactly. The number of slices therefore affects performance but never the results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from homestock.llm.corpus import map_text_batches
from homestock.llm.embeddings import (
    BLOCK_COMPONENTS,
    QUERY_KEY_TYPE,
    QUANTIZATION_SCALE,
    WAVE_COMPONENTS,
    search_top_k,
    assign_waves,
    quantize_embeddings,
    rows_per_block,
)
from homestock.llm.kernels import bit_slices
from homestock.storage.workspace import materialize

NUM_SLICES = 7
WEIGHT_BITS = 8

_BLOCK_SCHEMA = "ids binary, vectors binary, slices binary, width long, component_bytes long, dropped_bits long"


@dataclass(frozen=True)
class BitSlicedIndex:
    """A table with one row per block of vectors, and the scale used to quantize them.

    The table can be written to Parquet and read back, and the tables of two indexes with the same scale can be unioned.
    """

    blocks: DataFrame
    scale: float = QUANTIZATION_SCALE

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        wave_components: int = WAVE_COMPONENTS,
    ) -> DataFrame:
        """Return the top `k` inner products per query (vec_id, embedding) as query_id, 1-based rank, vec_id and score.

        Ties go to the smaller vec_id, and all rows are returned if there are fewer than `k`. With `exclude_self`, rows
        with the query's id are excluded. Queries are quantized and filtered in the same way as the indexed rows.
        Identical queries are deduplicated; different queries with the same id each get their own results.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        batched_queries = materialize(
            assign_waves(quantize_embeddings(queries, self.scale), wave_components),
            "queries",
        )
        kernel = partial(bit_slices.search, k, WEIGHT_BITS, exclude_self)
        results = search_top_k(
            batched_queries, self.blocks, kernel, [f"key {QUERY_KEY_TYPE}"], k
        )
        return results.selectExpr("key.id AS query_id", "rank", "id AS vec_id", "score")


def build_index(
    embeddings: DataFrame,
    scale: float = QUANTIZATION_SCALE,
    num_slices: int = NUM_SLICES,
    block_components: int = BLOCK_COMPONENTS,
) -> BitSlicedIndex:
    """Index the rows (vec_id, embedding) without a shuffle, quantizing each component x as floor(`scale` * x).

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors, including empty
    ones, are zero-padded. Duplicate rows and ids remain separate candidates, other columns are ignored, and empty input
    produces an empty index. A component or score that overflows 64 bits raises an error instead of giving a wrong value.
    """
    if not 1 <= num_slices <= 16:
        raise ValueError("an attribute has 1 to 16 slices")
    vectors = quantize_embeddings(embeddings, scale)
    kernel = partial(
        bit_slices.index_rows, rows_per_block(vectors, block_components), num_slices
    )
    return BitSlicedIndex(
        materialize(map_text_batches(vectors, kernel, _BLOCK_SCHEMA), "bit-slices"),
        scale,
    )
