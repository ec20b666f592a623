"""Tests for versioned tables, output sinks and intermediate storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from homestock.errors import DataError
from homestock.storage import sinks
from homestock.storage.files import Location
from homestock.storage.versioned import Journal, VersionedTable
from homestock.storage.workspace import intermediates, materialize, get_checkpoint_dir
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "part")
    versioned_table.replace(
        make_df(spark, "part int, text string", [(1, "a"), (2, "b"), (3, "c")])
    )
    return versioned_table


def test_replace_overwrites_and_deletes_only_specified_partitions(spark, table):
    original_df = table.read()
    original_dirs = table.folders()
    table.replace(
        make_df(spark, "part int, text string", [(2, "B"), (4, "D")]),
        {"2", "3", "4"},
        {"why": "test"},
    )
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "B"), (4, "D")]
    assert collect_sorted_tuples(original_df) == [(1, "a"), (2, "b"), (3, "c")]
    assert table.folders()["1"] == original_dirs["1"]
    assert (table.changed_since(1), table.note()) == ({"2", "3", "4"}, {"why": "test"})
    assert [Path(partition_dir).name for partition_dir in table.superseded()] == [
        "part=2",
        "part=3",
    ]
    assert table.read({"9"}).isEmpty()


def test_failed_replace_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr(
                "part", "if(part = 3, raise_error('stop'), 'new') AS text"
            )
        )
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(table.read().selectExpr("part", "'new' AS text"), {"1"})
    assert (table.version(), collect_sorted_tuples(table.read(), "text")) == (
        1,
        [("a",), ("b",), ("c",)],
    )


def test_conflicting_writer_cannot_overwrite_journal_entry(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path)))
    journal.append({"writer": 1}, after=0)
    with pytest.raises(FileExistsError):
        journal.append({"writer": 2}, after=0)
    assert journal.entry() == {"writer": 1}


def test_intermediates_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    outer_df = materialize(spark.range(3), "kept")
    with intermediates():
        temp_file = Path(
            urlparse(materialize(spark.range(3), "passing").inputFiles()[0]).path
        )
        assert temp_file.exists() and temp_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not temp_file.parent.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_replace_folder_overwrites_only_previous_output(spark, tmp_path):
    sinks.replace_folder(spark.range(3), str(tmp_path))
    assert sinks.replace_folder(spark.range(1), str(tmp_path)).count() == 1
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(DataError, match="notes.txt"):
        sinks.replace_folder(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_failed_write_preserves_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "it's here")

    def overwrite(value_expr, num_partitions):
        return sinks.replace_folder(
            spark.range(num_partitions).selectExpr(
                f"{value_expr} AS `A text`", "id AS part"
            ),
            output_dir,
            "part",
        )

    overwrite("'old'", num_partitions=2)
    with pytest.raises(PySparkException):
        overwrite("if(id = 1, raise_error('stop'), 'new')", num_partitions=2)
    assert collect_sorted_tuples(spark.read.parquet(output_dir)) == [
        ("old", 0),
        ("old", 1),
    ]
    assert collect_sorted_tuples(overwrite("'new'", num_partitions=1)) == [("new", 0)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        sinks.SUPERSEDED_MARKER,
        "it's here",
    ]
    assert len(list((tmp_path / sinks.SUPERSEDED_MARKER).glob("*/part=*"))) == 2


def test_sanitize_column_names(spark):
    df = spark.sql("SELECT 1, 2")
    assert sinks.sanitize_column_names(df.toDF("YoY % change", "año")).columns == [
        "YoY___change",
        "a_o",
    ]
    with pytest.raises(DataError, match="a_b"):
        sinks.sanitize_column_names(df.toDF("a b", "A-B"))
