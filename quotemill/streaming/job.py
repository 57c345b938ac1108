"""Base class shared by all streaming jobs."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.session import WRITE_SETTINGS, apply_json_settings
from quotemill.sources.tables import AppendTable
from quotemill.streaming.monitor import log_health


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one folder.

    A job restarted on the same folder resumes from its checkpoint. Spark replays the in-flight
    micro-batch and :meth:`process` receives the same idempotency token, so writes are exactly-once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the job's streaming plan. Filters applied here are pushed down to the source."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, token: str) -> None:
        """Write one micro-batch of the prepared stream."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``, e.g. ``"5 seconds"``, or else ``availableNow``."""
        apply_json_settings(self.spark)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .queryName(self.folder)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all available data, then stop and log the query's health."""
        query = self.start(*streams)
        query.awaitTermination()
        log_health(query)
        return self

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, so the caller's config is unaffected.
        for key, value in WRITE_SETTINGS.items():
            batch.sparkSession.conf.set(key, value)
        # The query ID is stored in the checkpoint: it is stable across restarts and unique per job.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.process(batch, f"{query_id}-{batch_id}")


class AppendJob(StreamJob):
    """Appends every row of a stream to a table exactly once."""

    def __init__(self, spark: SparkSession, folder: str, table: AppendTable):
        super().__init__(spark, folder)
        self.table = table

    def process(self, batch: DataFrame, token: str) -> None:
        self.table.append(batch, token)
