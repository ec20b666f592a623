"""Fault injection for a local session: simulate shuffle file loss from a failed executor, or kill a job mid-write."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from homestock.storage.files import Location, NewFolder
from tests.support import configured

# Every method the library uses to modify the catalog or the filesystem.
_FAILURE_POINTS = (
    (SparkSession, "sql"),
    (DataFrameWriter, "saveAsTable"),
    (DataFrameWriter, "parquet"),
    (Location, "move_to"),
    (NewFolder, "discard"),
)


class SimulatedKill(BaseException):
    """Simulates a process kill. Extends BaseException so that `except Exception` handlers do not catch it."""


@contextmanager
def after_every_step(look):
    """Call `look` after each catalog or filesystem change, so it can inspect the state a kill at that point would leave."""
    reentrancy_guard = []

    def wrap_with_callback(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            if not reentrancy_guard:
                reentrancy_guard.append(method)
                look()
                reentrancy_guard.clear()
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        for cls, method_name in _FAILURE_POINTS:
            monkeypatch.setattr(
                cls, method_name, wrap_with_callback(getattr(cls, method_name))
            )
        yield


@contextmanager
def killed_when(condition):
    """Abort the block with SimulatedKill after the first step where `condition()` is true. Fail the test if it never is."""

    def kill_if_condition_met():
        if condition():
            raise SimulatedKill

    with pytest.raises(SimulatedKill), after_every_step(kill_if_condition_met):
        yield


@contextmanager
def losing_shuffles(spark):
    """Report the only host as lost once per stage, after some of its tasks have completed and before others have started.

    The remaining tasks then read recomputed input, so any nondeterminism shows up as missing or duplicate rows.
    Fail the test unless Spark actually retried a stage.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    interrupted_stage_ids = set()
    tracker = sc.statusTracker()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_loss():
        while not stop_event.wait(0.005):
            for stage in map(
                tracker.getStageInfo,
                set(tracker.getActiveStageIds()) - interrupted_stage_ids,
            ):
                if stage and 0 < stage.numCompletedTasks < stage.numTasks:
                    interrupted_stage_ids.add(stage.stageId)
                    scheduler.workerRemoved("worker", host, "lost for a test")

    shuffle_conf = {
        "spark.sql.shuffle.partitions": 3 * sc.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf), ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        injection_future.result()
    assert any(
        stage and stage.currentAttemptId
        for stage in map(tracker.getStageInfo, interrupted_stage_ids)
    )
