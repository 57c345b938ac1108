"""Streaming comparison of polled prices against live tick prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.market import (
    MATCH_TOLERANCE_SECONDS,
    compute_tick_deviations,
    extract_polled_prices,
)
from quotemill.operators.quotes import filter_usable_ticks
from quotemill.session import cached, run_in_parallel
from quotemill.sources.tables import BY_DAY, AppendTable, KeyedTable, TableLayout
from quotemill.streaming.job import StreamJob

SEEN_TICKS = TableLayout(
    "tick_id bigint, symbol string, event_time timestamp, price double",
    order=("event_time",),
    partitions=BY_DAY,
    rebalanced=False,
)
DEVIATIONS = TableLayout(
    """snapshot_id bigint, symbol string, event_time timestamp, current_price double,
    tick_time timestamp, tick_id bigint, tick_price double, deviation_pct double""",
    order=("symbol", "event_time"),
    partitions=BY_DAY,
)


class SnapshotDeviation(StreamJob):
    """Compares each polled price with the preceding live tick and upserts into ``deviations``.

    A stream-stream join would match a snapshot to every tick within the tolerance and drop late
    rows. Instead, new snapshots are matched against stored ticks, new ticks are matched against the
    stored snapshots just after them, and the match with the latest tick is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance_seconds: int = MATCH_TOLERANCE_SECONDS,
    ):
        super().__init__(spark, folder)
        self.tolerance = tolerance_seconds
        self.deviations = KeyedTable(spark, f"{folder}/deviations", DEVIATIONS)
        self.ticks = AppendTable(spark, f"{folder}/ticks", SEEN_TICKS)

    def prepare(self, snapshots: DataFrame, ticks: DataFrame) -> DataFrame:
        tick_prices = filter_usable_ticks(ticks).select(*self.ticks.schema.names)
        return extract_polled_prices(snapshots).unionByName(
            tick_prices, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, token: str) -> None:
        ticks = batch.filter(F.isnotnull("tick_id")).select(*self.ticks.schema.names)
        with cached(
            batch.filter(F.isnotnull("snapshot_id")).drop("tick_id", "price")
        ) as snapshots:
            run_in_parallel(
                self.spark,
                lambda: self._revise(snapshots, ticks, token),
                lambda: self.ticks.append(ticks, token),
            )

    def _revise(self, snapshots: DataFrame, ticks: DataFrame, token: str) -> None:
        stored_ticks = self.ticks.read_near(
            snapshots, ["symbol"], before=self.tolerance, unless_from=token
        )
        stored_snapshots = self.deviations.read_near(
            ticks, ["symbol"], after=self.tolerance
        )
        deviations = compute_tick_deviations(
            snapshots.union(stored_snapshots.select(*snapshots.columns)),
            ticks.union(stored_ticks),
            self.tolerance,
        )
        self.deviations.upsert(
            deviations, token, ["snapshot_id"], ["tick_time", "tick_id"]
        )
