"""Streaming tick deduplication with no limit on how late a duplicate can arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.feeds import TICK_VALUE_COLUMNS
from quotemill.operators.quotes import PRICE_KEY
from quotemill.sources.inputs import SCHEMAS
from quotemill.sources.tables import BY_DAY, AppendTable, TableLayout
from quotemill.streaming.job import StreamJob

DEDUPLICATED_TICKS = TableLayout(
    SCHEMAS["ticks"], order=("symbol", "event_time"), partitions=BY_DAY
)


class TickDedup(StreamJob):
    """Deduplicates ticks on key and value columns, appending first occurrences to ``kept``.

    Duplicates share an event time, so only that time range of the table is scanned for matches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.kept = AppendTable(spark, f"{folder}/kept", DEDUPLICATED_TICKS)

    def process(self, batch: DataFrame, token: str) -> None:
        dedup_columns = (*PRICE_KEY, *TICK_VALUE_COLUMNS)
        deduplicated = batch.groupBy(*dedup_columns).agg(
            F.min("tick_id").alias("tick_id"),
            *[
                F.min_by(name, "tick_id").alias(name)
                for name in ("partition_no", "arrived_at")
            ],
        )
        stored_ticks = self.kept.read_near(batch, ["symbol"], unless_from=token)
        is_duplicate = [
            deduplicated[name].eqNullSafe(stored_ticks[name]) for name in dedup_columns
        ]
        self.kept.append(
            deduplicated.join(stored_ticks, is_duplicate, "left_anti"), token
        )
