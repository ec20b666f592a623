"""Base class for streaming jobs, providing a checkpointed query and backfill from a stored feed."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homestock.errors import DataError
from homestock.sources.feeds import fingerprint_files, read_table, table_path
from homestock.sources.schemas import FEED_SCHEMAS, to_ddl
from homestock.storage.files import Location, TemporaryFolder
from homestock.storage.versioned import Journal
from homestock.storage.workspace import intermediates, resolve_output_folder


class StreamJob(ABC):
    """Streams Parquet files from an input directory and stores its output and checkpoint under `folder`.

    Restatements arrive months late and must not be dropped, so a watermark could never evict state.
    Jobs therefore keep large state in persisted tables. Applying a batch is idempotent, so the result
    stays correct when the query is stopped and resumed.
    """

    feed = "observations"
    arrival_column = "loaded_at"
    output_mode = "append"
    # Maximum input bytes per micro-batch when processing a backlog. A larger file gets its own batch.
    batch_bytes = 64 << 30

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder, "stream")

    @abstractmethod
    def prepare(self, input_path: str) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored result with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""

    def arrivals(self, input_path: str) -> DataFrame:
        """Read the feed as a stream from `input_path` and its subdirectories."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=self.batch_bytes
        )
        return reader.schema(to_ddl(FEED_SCHEMAS[self.feed])).parquet(input_path)

    def start(
        self, input_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Poll at `trigger_interval` (e.g. '5 minutes'), or stop once caught up if unset."""
        writer = (
            self.prepare(input_path)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(intermediates()(self.apply))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def replay(self, source: str, num_deliveries: int = 3) -> DataFrame:
        """Backfill from a stored feed, split into `num_deliveries` deliveries, and return the result.

        The query stops after each delivery and resumes from its checkpoint for the next. Delivery names and contents
        are deterministic, so a rerun skips those already delivered. Backfilling different source data, or with a
        different number of deliveries, requires a new output directory.
        """
        df = read_table(self.spark, source, self.feed)
        base_dir = Location(self.spark, self.folder)
        input_dir = base_dir / "inbox"
        journal = Journal(base_dir / "plan")
        plan = {
            "feed": fingerprint_files(self.spark, [table_path(source, self.feed)]),
            "deliveries": num_deliveries,
        }
        if not journal.version():
            journal.append(plan)
        if journal.entry() != plan:
            raise DataError(
                f"{self.folder} holds the backfill of other rows, which this one would count again"
            )
        delivered_ids = list(map(int, input_dir.names()))
        if delivered_ids:
            self.start(input_dir.uri).awaitTermination()
        if pending_ids := [
            delivery_id
            for delivery_id in range(num_deliveries)
            if delivery_id not in delivered_ids
        ]:
            staging_dir = TemporaryFolder(self.spark, self.folder, "waiting")
            deliveries_df = df.withColumn(
                "delivery", self._delivery(df, num_deliveries)
            )
            deliveries_df.filter(F.col("delivery").isin(pending_ids)).write.parquet(
                staging_dir.uri, "append", "delivery"
            )
            for delivery_id in pending_ids:
                if not (
                    delivery_dir := staging_dir / f"delivery={delivery_id}"
                ).exists():
                    df.limit(0).write.parquet(delivery_dir.uri)
                delivery_dir.move_to(input_dir / f"{delivery_id:06d}")
                self.start(input_dir.uri).awaitTermination()
            staging_dir.discard()
        return self.read()

    def _delivery(self, df: DataFrame, num_deliveries: int) -> Column:
        """Bucket rows into deliveries by arrival time, or by row hash if all rows arrived in the same second."""
        arrival_epoch = F.expr(
            f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {self.arrival_column})"
        )
        min_epoch, max_epoch = df.agg(
            F.min(arrival_epoch), F.max(arrival_epoch)
        ).first()
        if min_epoch == max_epoch:
            return F.pmod(F.xxhash64(*df.columns), F.lit(num_deliveries))
        return F.coalesce(
            F.width_bucket(
                arrival_epoch, F.lit(min_epoch), F.lit(max_epoch + 1), num_deliveries
            )
            - 1,
            F.lit(0),
        )
