"""Tests that streaming output matches a batch run over all input so far, after each micro-batch and across restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from homestock.errors import DataError
from homestock.sources.schemas import FEED_SCHEMAS
from homestock.streaming.feed import DeliveryMonitor, FileLoader
from homestock.streaming.monthly import (
    CondoDiscount,
    ImputedPanel,
    JumpAlerts,
    MonthEndValues,
    StateWealth,
    ZipView,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    merge_feed_rows,
    day,
    run_sql_definition,
    make_delivery_row,
    reading,
    survey_rows,
    collect_sorted_tuples,
    write_tables,
    zip_rows,
)

STATIC_ROWS = merge_feed_rows(
    zip_rows("00001"),
    zip_rows("00002"),
    zip_rows("00003", county="Erie"),
    survey_rows("00002", 2017, own_sf=5),
    {"price_index": [("PCEPI", "2020-01-01", "125")]},
)

BATCHES = [
    [
        reading("r00001", "2019-01-31", 100.0),
        reading("r00001", "2019-02-28", 200.0),
        reading("r00001", "2019-03-15", 100.0),
        reading("r00001", "2019-02-28", 90.0, "ZCON"),
        reading("r00002", "2018-12-31", 300.0),
    ],
    # A restatement, a month-end row that supersedes a mid-month row, and a stale late-arriving row that is discarded.
    [
        reading("r00001", "2019-02-28", None, loaded="2025-02-01"),
        reading("r00001", "2019-03-31", 105.0),
        reading("r00001", "2019-03-31", 1.0, loaded="2019-04-01"),
    ],
    # A new ZIP, a ZIP whose latest observation now maps to a different survey year, and an out-of-order observation.
    [
        reading("r00003", "2019-01-31", 50.0, "ZCON"),
        reading("r00002", "2021-01-31", 400.0),
        reading("r00001", "2018-12-31", 10.0),
        reading("r00001", "2019-01-31", 80.0, "ZCON"),
    ],
    [reading(None, "2019-01-31", 1.0, loaded="2025-03-09 02:30")],
]


def process_batch(job, input_dir, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(FEED_SCHEMAS[job.feed], rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    job.start(str(input_dir)).awaitTermination()


def test_restart_recovers_from_failure_between_table_writes(spark, tmp_path):
    class FailingJumpAlerts(JumpAlerts):
        def refresh(self, months, commit_metadata):
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        process_batch(
            FailingJumpAlerts(spark, f"{tmp_path}/job"), tmp_path / "inbox", BATCHES[0]
        )
    job = JumpAlerts(spark, f"{tmp_path}/job")
    job.start(f"{tmp_path}/inbox").awaitTermination()
    assert collect_sorted_tuples(job.read(), "month", "change") == [
        (day("2019-02-01"), 1),
        (day("2019-03-01"), -0.5),
    ]


def test_replayed_batches_and_redelivered_rows_are_deduplicated(spark, tmp_path):
    class FailingFileLoader(FileLoader):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError

    # The malformed line is synthetic test data.
    payload = "indicator_id,region_id,date,value\nZSFH,1,2020-01-31,1.0\nZSFH,1,2020-01-31,1\nZSFH,2,2020-01-31,\nbroken"
    with pytest.raises(StreamingQueryException):
        process_batch(
            FailingFileLoader(spark, f"{tmp_path}/job"),
            tmp_path / "inbox",
            [make_delivery_row(1, "observations", payload)],
        )
    job = FileLoader(spark, f"{tmp_path}/job")
    process_batch(
        job,
        tmp_path / "inbox",
        [
            make_delivery_row(
                2, "observations", payload + "\nZSFH,1,2020-01-31,2", at="2030-01-01"
            )
        ],
    )
    assert collect_sorted_tuples(job.read(), "region_id", "value") == [
        ("1", 1),
        ("1", 2),
        ("2", None),
    ]
    assert collect_sorted_tuples(job.quarantine(), "file_id", "status") == [
        (1, "bad_shape"),
        (2, "bad_shape"),
    ]


@pytest.mark.parametrize("kind", [FileLoader, DeliveryMonitor, JumpAlerts])
def test_replaying_empty_feed_returns_no_rows(spark, tmp_path, kind):
    assert kind(spark).replay(write_tables(tmp_path, {})).isEmpty()


@pytest.mark.parametrize(
    "loaded", ["2025-01-0{}", "2025-01-15"], ids=["over days", "at one instant"]
)
def test_restarted_backfill_counts_each_row_exactly_once(spark, tmp_path, loaded):
    attempted_batch_ids = []

    class FailOnceMonitor(DeliveryMonitor):
        def apply(self, batch_df, batch_id):
            attempted_batch_ids.append(batch_id)
            if attempted_batch_ids == [0, 1]:
                raise InterruptedError
            super().apply(batch_df, batch_id)

    rows = [
        reading(f"r{n}", "2019-01-31", 1.0, loaded=loaded.format(1 + n % 9))
        for n in range(40)
    ]
    source = write_tables(tmp_path / "source", {"observations": rows * 2})
    job_dir = f"{tmp_path}/job"
    with pytest.raises(StreamingQueryException):
        FailOnceMonitor(spark, job_dir).replay(source)
    for _ in range(2):
        assert_same_rows(
            FailOnceMonitor(spark, job_dir).replay(source),
            run_sql_definition(source, "weekly_delivery_counts"),
        )
    assert attempted_batch_ids == [0, 1, 1, 2]
    assert spark.read.parquet(f"{job_dir}/inbox/*").count() == 80
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    with pytest.raises(DataError, match="other rows"):
        FailOnceMonitor(spark, job_dir).replay(
            write_tables(tmp_path / "source", {"observations": rows})
        )


def test_backlog_is_split_into_micro_batches_without_data_loss(spark, tmp_path):
    job = MonthEndValues(spark, f"{tmp_path}/job")
    job.batch_bytes = 1
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(FEED_SCHEMAS[job.feed], BATCHES[0]),
        tmp_path / "inbox" / "early.parquet",
    )
    process_batch(job, tmp_path / "inbox", BATCHES[1])
    assert job.monthly.version() == 2
    source = write_tables(tmp_path / "all", {"observations": BATCHES[0] + BATCHES[1]})
    assert_same_rows(job.read(), run_sql_definition(source, "monthly_winners"))
