"""Streaming jobs that ingest feed files and monitor data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.dates import month_start
from homestock.functions.numbers import finite_or_null
from homestock.sources.observation_files import OK, READING_COLUMNS, judge_lines
from homestock.sources.schemas import FEED_SCHEMAS, to_ddl
from homestock.storage.files import Location
from homestock.storage.sinks import cluster_for_write
from homestock.storage.versioned import VersionedTable
from homestock.storage.workspace import materialize, resolve_output_folder
from homestock.streaming.job import StreamJob

WINDOW_DAYS = 7
LATE_AFTER_DAYS = 31
STATE_PARTITIONS = 4


class FileLoader(StreamJob):
    """Appends deduplicated readings from landed observation files and quarantines invalid lines and files."""

    feed = "feed_files"
    arrival_column = "landed_at"

    def prepare(self, input_path: str) -> DataFrame:
        return judge_lines(
            self.arrivals(input_path)
            .filter("feed = 'observations'")
            .select("file_id", "file_path", "body")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = materialize(batch_df, "judged-lines")
        rejected_df = lines_df.filter(F.col("status") != OK).drop(*READING_COLUMNS)
        rejected_df.write.mode("overwrite").parquet(
            f"{self.folder}/quarantine/batch={batch_id}"
        )

        readings_df = lines_df.filter(F.col("status") == OK).select(
            *READING_COLUMNS, month_start("date").alias("month")
        )
        new_df = readings_df.distinct()
        if Location(self.spark, self._readings_folder).exists():
            months = [
                month for (month,) in readings_df.select("month").distinct().collect()
            ]
            new_df = readings_df.subtract(
                self._stored().filter(F.col("month").isin(months))
            )
        cluster_for_write(new_df, "month").write.mode("append").partitionBy(
            "month"
        ).parquet(self._readings_folder)

    def read(self) -> DataFrame:
        return self._stored().drop("month")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines and files with their status and raw text."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")

    @property
    def _readings_folder(self) -> str:
        return f"{self.folder}/readings"

    def _stored(self) -> DataFrame:
        columns = {
            name: FEED_SCHEMAS["observations"][name] for name in READING_COLUMNS
        } | {"month": "date"}
        return self.spark.read.schema(to_ddl(columns)).parquet(self._readings_folder)


class DeliveryMonitor(StreamJob):
    """Counts rows, late rows, missing values and null keys per indicator over a 7-day sliding window of arrival time.

    The state store holds one row per indicator and day. Weekly totals are rolled up from these daily counts, so each
    reading is aggregated once instead of being duplicated into seven overlapping windows.
    """

    output_mode = "complete"

    _COUNTS = {
        "row_count": "true",
        "late_rows": f"datediff(day, date) > {LATE_AFTER_DAYS}",
        "missing_values": "value IS NULL",
        "null_keys": "region_id IS NULL OR date IS NULL",
    }

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        # A query's shuffle partition count is fixed at first start, with one state store per partition. This state is
        # small and needs only a few; a separate session keeps the setting from affecting other jobs.
        super().__init__(
            spark.newSession(), resolve_output_folder(spark, folder, "stream")
        )
        self.spark.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
        self._weeks = VersionedTable(spark, f"{self.folder}/weeks", "year")

    def prepare(self, input_path: str) -> DataFrame:
        return (
            self.arrivals(input_path)
            .withColumns(
                {
                    "day": F.col("loaded_at").cast("date"),
                    "value": finite_or_null(F.col("value")),
                }
            )
            .groupBy("day", "indicator_id")
            .agg(
                *(
                    F.expr(f"count_if({condition}) AS {name}")
                    for name, condition in self._COUNTS.items()
                )
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        weekly_df = (
            batch_df.withColumn("days_in", F.explode(F.lit(list(range(WINDOW_DAYS)))))
            .groupBy(
                F.date_sub("day", "days_in")
                .cast("timestamp_ntz")
                .alias("window_start"),
                "indicator_id",
            )
            .agg(*(F.sum(name).alias(name) for name in self._COUNTS))
        )
        self._weeks.replace(weekly_df.withColumn("year", F.year("window_start")))

    def read(self) -> DataFrame:
        return self._weeks.read().drop("year")


def stream_ingest_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the delivered files through `FileLoader` and return the deduplicated readings."""
    return FileLoader(spark, target).replay(source)


def stream_delivery_monitor(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the feed through `DeliveryMonitor` and return the weekly counts."""
    return DeliveryMonitor(spark, target).replay(source)
