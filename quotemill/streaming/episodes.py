"""Incremental sessionisation of an alert stream into episodes."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.times import DAY
from quotemill.operators.alerts import (
    EPISODE_GAP_SECONDS,
    aggregate_alert_bursts,
    episodes,
    merge_bursts,
)
from quotemill.sources.tables import BY_DAY, KeyedTable, TableLayout
from quotemill.streaming.job import StreamJob

ALERT_BURSTS = TableLayout(
    """symbol string, alert_type string, first_time timestamp, last_time timestamp, alerts bigint,
    peak_change double""",
    order=("symbol", "alert_type", "first_time"),
    partitions=BY_DAY,
    time="first_time",
)


class AlertEpisodes(StreamJob):
    """Sessionises alerts into episodes, which late alerts may extend or merge.

    To avoid rebuilding stored episodes when that happens, the ``bursts`` table holds partial
    aggregates per ``gap_seconds`` bucket, and :meth:`episodes` combines them on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = EPISODE_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        if DAY % gap_seconds:
            raise ValueError(f"the gap must divide a day evenly: {gap_seconds} seconds")
        self.gap_seconds = gap_seconds
        self.bursts = KeyedTable(spark, f"{folder}/bursts", ALERT_BURSTS)

    def prepare(self, alerts: DataFrame) -> DataFrame:
        return alerts.select("symbol", "alert_type", "event_time", "price_change")

    def process(self, batch: DataFrame, token: str) -> None:
        bursts = aggregate_alert_bursts(batch, self.gap_seconds)
        self.bursts.merge(
            bursts, token, lambda combined: merge_bursts(combined, self.gap_seconds)
        )

    def episodes(self) -> DataFrame:
        """Return all episodes, including those still open."""
        return episodes(self.bursts.read(), self.gap_seconds)
