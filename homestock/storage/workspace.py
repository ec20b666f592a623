"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.session import open_files, transient_shuffles
from homestock.storage.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Keep row groups small, because a task buffers one for each output partition it writes.
_PART_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
}

_intermediate_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "intermediate_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def resolve_output_folder(spark: SparkSession, target: str | None, label: str) -> str:
    """Return `target` if set, otherwise a temporary path that is deleted on application exit."""
    return (
        target
        or (TemporaryFolder(spark, get_checkpoint_dir(spark), "output") / label).uri
    )


def _create_scoped_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), label)
    if (scoped_folders := _intermediate_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def create_intermediate_folder(spark: SparkSession, label: str) -> str:
    """Create a directory that is deleted when the enclosing `intermediates` block, or else the application, exits."""
    return _create_scoped_folder(spark, label).uri


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table and return a DataFrame that reads it.

    This avoids recomputation, truncates lineage, allows column pruning, and gives the planner accurate size statistics.
    """
    return materialize_with_folder(rows, label)[0]


def materialize_with_folder(
    rows: DataFrame, label: str
) -> tuple[DataFrame, TemporaryFolder]:
    """Like `materialize`, but also return the directory so the caller can delete it once it is no longer needed."""
    folder = _create_scoped_folder(rows.sparkSession, label)
    rows.write.mode("append").parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri), folder


def materialize_parts(
    rows: DataFrame, conditions: Sequence[Column], label: str
) -> list[tuple[DataFrame, TemporaryFolder]]:
    """Like `materialize_with_folder`, but split into one table per condition. Every row must match exactly one."""
    spark = rows.sparkSession
    base_dir = _create_scoped_folder(rows.sparkSession, label)
    partition_col = "stored_part"
    folders = [
        TemporaryFolder(spark, base_dir.uri, f"{partition_col}=part")
        for _ in conditions
    ]
    partition_value = F.coalesce(
        *(
            F.when(condition, folder.name.partition("=")[2])
            for condition, folder in zip(conditions, folders)
        )
    )
    with open_files(spark, len(conditions)), transient_shuffles(spark):
        rows.withColumn(partition_col, partition_value).write.options(
            **_PART_WRITE_OPTIONS
        ).parquet(base_dir.uri, "append", partitionBy=partition_col)
    return [
        (spark.read.schema(rows.schema).parquet(folder.uri), folder)
        for folder in folders
    ]


@contextmanager
def intermediates() -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so that they don't accumulate in long-running jobs."""
    scoped_folders: list[TemporaryFolder] = []
    token = _intermediate_scope.set(scoped_folders)
    try:
        yield
    finally:
        _intermediate_scope.reset(token)
        for folder in scoped_folders:
            folder.discard()
