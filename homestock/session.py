"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance only; no result depends on them.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Adaptive query execution uses runtime statistics to choose broadcast joins, and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The wealth estimate alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # A table has a few hundred date partitions; the overhead of one task each would exceed the listing time.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit applies."""
    builder = SparkSession.builder.appName("homestock").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark job for each item in a thread pool, so that small jobs don't leave the cluster idle."""
    spark = SparkSession.active()
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query in the block finishes, unless the session already sets this option.

    By default they remain until the next JVM garbage collection, so files from consecutive steps accumulate on disk.
    The setting is reference counted: blocks may overlap across threads, and the last one to exit unsets it.
    """
    with _cleanup_lock:
        if (
            is_managed := spark in _cleanup_ref_counts
            or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        ):
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if is_managed:
            with _cleanup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


@contextmanager
def open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Let a task write `count` partitions concurrently without sorting, unless the session already sets this option."""
    if is_managed := spark.conf.get(CONCURRENT_WRITERS_KEY, None) is None:
        # Add one because Spark falls back to sorting as soon as the limit is reached.
        spark.conf.set(CONCURRENT_WRITERS_KEY, count + 1)
    try:
        yield
    finally:
        if is_managed:
            spark.conf.unset(CONCURRENT_WRITERS_KEY)
