"""Shared helpers for reading document text, building document keys and adding result columns.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Other columns may have any name: they
are passed through or ignored, and any that collides with a result column is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestock.llm.kernels.text import MEGABYTE, Batches, Columns, apply_sliced
from homestock.operators.skew import MAX_BROADCAST_KEYS
from homestock.storage.workspace import (
    create_intermediate_folder,
    intermediates,
    materialize,
)

DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * MEGABYTE


def sanitized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def doc_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls first."""
    # Match the type the key has when read back from a table, so joins need no cast and can reuse a partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(DOC_KEY_TYPE)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if it is referenced for every element of an array."""
    return F.transform(F.array(value), func)[0]


def exclusive_cumsum(
    value: str | Column, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Return the cumulative sum of `value` within each window partition, excluding the current row."""
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def with_global_cumsums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column],
    num_partitions: int,
) -> DataFrame:
    """Add a table-wide exclusive cumulative sum column for each entry in `values`. The ordering must have no ties.

    With multiple partitions, each range is summed by its own task and only the range totals go to a single task.
    """
    if num_partitions <= 1:
        return df.withColumns(
            {
                name: exclusive_cumsum(value, [], order_by)
                for name, value in values.items()
            }
        )
    # Materialize because the range boundaries are sampled and both consumers must see the same ones.
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            "part", F.spark_partition_id()
        ),
        "ranges",
    )
    totals = partitioned.groupBy("part").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = totals.select(
        "part", *(exclusive_cumsum(name, [], ["part"]).alias(name) for name in values)
    )
    cumsums = {
        name: F.col(name) + exclusive_cumsum(value, ["part"], order_by)
        for name, value in values.items()
    }
    return partitioned.join(offsets, "part").withColumns(cumsums).drop("part")


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it created."""
    folder = create_intermediate_folder(spark, "result")
    with intermediates():
        result = compute()
        result.write.mode("append").parquet(folder)
    return spark.read.schema(result.schema).parquet(folder)


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Lower the session's Arrow batch size limit unless it is already configured. This affects memory only.

    The executor and Python hold several off-heap copies of each batch, and text data fills batches to the limit.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_text_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a batch size limit suited to text data."""
    _limit_arrow_batch_size(df)
    return df.mapInArrow(kernel, schema)


def with_text_columns(
    docs: DataFrame,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add the columns that `kernel` computes from Arrow batches of text, without a shuffle."""

    def text_columns(texts: pa.Array) -> pa.Array:
        return apply_sliced(kernel, slice_bytes, texts)

    _limit_arrow_batch_size(docs)
    text_udf = F.arrow_udf(text_columns, schema)
    result = text_udf(sanitized_text())
    return docs.withColumns({name: result[name] for name in text_udf.returnType.names})


def with_doc_results(
    docs: DataFrame,
    compute_results: Callable[[], DataFrame],
    build_columns: Callable[[Column], Mapping[str, Column]],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add columns built from each document's result struct, which is null for documents without a result.

    `compute_results` returns at most one row per `doc_key`, with the key in the `doc` column. If the keys are few
    enough to broadcast, only documents with a result are shuffled; otherwise all documents are.
    """
    temp_name = "finding" + "_" * max(map(len, docs.columns))
    result_col = F.col(temp_name)
    results = materialize_and_cleanup(docs.sparkSession, compute_results)
    result_structs = results.select(F.struct("*").alias(temp_name)).hint("merge")
    if results.count() <= max_broadcast_keys:
        key_hashes = F.broadcast(results.select(F.xxhash64("doc").alias(temp_name)))
        hash_matches = F.xxhash64(doc_key()) == result_col
        matched = docs.join(key_hashes, hash_matches, "left_semi").join(
            result_structs, doc_key() == result_col["doc"], "left"
        )
        joined = matched.union(
            docs.join(key_hashes, hash_matches, "left_anti").withColumn(
                temp_name, F.lit(None)
            )
        )
    else:
        joined = docs.join(result_structs, doc_key() == result_col["doc"], "left")
    return joined.withColumns(dict(build_columns(result_col))).drop(temp_name)
