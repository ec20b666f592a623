"""Full-overwrite sinks for plain Parquet directories that any tool can read.

Each version is written to a staging directory and swapped in only once complete, so a failed write leaves the previous
version readable. Replaced versions move to a sibling `_superseded` directory for a retention policy to expire. The
swap takes two renames and is not atomic; use `PublishedTable` for outputs that must stay readable throughout.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from homestock.errors import DataError
from homestock.session import transient_shuffles
from homestock.storage.files import Location, TemporaryFolder

SUPERSEDED_MARKER = "_superseded"
# The data is mostly doubles, so higher gzip levels take longer without improving compression.
FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def parquet_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet writer options. Doubles are mostly distinct, so dictionary encoding them only adds overhead."""
    return FAST_GZIP_OPTIONS | {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }


@contextmanager
def next_version(
    spark: SparkSession, folder: str, own_names: tuple[str, ...]
) -> Iterator[str]:
    """Yield a staging path that replaces `folder` if the block exits without an error.

    To guard against mistyped paths, raise `DataError` if any entry in `folder` lacks one of the `own_names` prefixes.
    """
    current = Location(spark, folder)
    if unexpected_names := [
        name for name in current.names() if not name.startswith(own_names)
    ]:
        raise DataError(
            f"{current.uri} is not an earlier output and won't be replaced: it holds {unexpected_names[0]}"
        )
    parent, _, name = current.absolute().rpartition("/")
    staging_dir = TemporaryFolder(spark, parent, "_draft")
    try:
        yield (staging_dir / name).uri
        backup = Location(
            spark,
            f"{parent}/{SUPERSEDED_MARKER}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
        )
        if current.exists():
            current.move_to(backup)
        try:
            (staging_dir / name).move_to(current)
        finally:
            if backup.exists() and not current.exists():
                backup.move_to(current)
    finally:
        staging_dir.discard()


def replace_folder(
    df: DataFrame, folder: str, partition: str | None = None, compression: str = "gzip"
) -> DataFrame:
    """Overwrite `folder` with `df` as Parquet and return a DataFrame that reads the written files."""
    own_names = ("part-", f"{partition}=") if partition else ("part-",)
    with next_version(
        df.sparkSession, folder, own_names
    ) as staging_path, transient_shuffles(df.sparkSession):
        df.write.options(**parquet_options(df)).parquet(
            staging_path, partitionBy=partition, compression=compression
        )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def resolve_last_complete_path(spark: SparkSession, folder: str) -> str:
    """Return `folder`, or its latest superseded version if a swap is in progress or was interrupted between renames."""
    current = Location(spark, folder)
    if current.exists():
        return folder
    parent, _, name = current.absolute().rpartition("/")
    staged_output = Location(spark, parent).last_name(f"_draft-*/{name}")
    latest_backup = Location(spark, f"{parent}/{SUPERSEDED_MARKER}").last_name(
        f"{name}-{8 * '[0-9]'}T*"
    )
    return (
        f"{parent}/{SUPERSEDED_MARKER}/{latest_backup}"
        if staged_output and latest_backup
        else folder
    )


def cluster_for_write(df: DataFrame, partition: str, *sort_cols: str) -> DataFrame:
    """Cluster rows so that a partitioned write produces few files per partition, each sorted by `sort_cols`.

    Unlike repartitioning, rebalancing splits a skewed partition across multiple tasks.
    """
    return df.hint("rebalance", partition).sortWithinPartitions(partition, *sort_cols)


def sanitize_column_name(name: str) -> str:
    """Replace every character that is not an ASCII letter or digit with an underscore."""
    return re.sub("[^A-Za-z0-9]", "_", name)


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Apply `sanitize_column_name` to every column. Raise `DataError` if the results collide, ignoring case."""
    names = [sanitize_column_name(name) for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ):
        raise DataError(f"column names collide after cleaning: {', '.join(duplicates)}")
    return df.toDF(*names)
