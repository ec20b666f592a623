"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid
from pathlib import Path

import pytest

from homestock.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            # Some tests monitor task-level progress of every stage and delete its input mid-run.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.liveUpdate.period": "0",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def new_database(spark):
    """Return a factory for empty databases. A second database simulates the catalog of a later session."""

    def create_database():
        name = f"test_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {name}")
        return name

    return create_database


@pytest.fixture(scope="session")
def tables():
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source(tables, tmp_path_factory):
    """Write the smallest sample tables with edge-case rows appended and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("source"), EDGE_CASE_ROWS, base=tables / "sf0.001"
    )
