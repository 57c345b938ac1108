"""Windowed aggregation with per-symbol watermarks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.columns import first_matching_label
from quotemill.operators.indicators import window_indicators
from quotemill.operators.lateness import is_window_closed, with_prior_max_event_time
from quotemill.operators.quotes import filter_usable_ticks
from quotemill.session import cached, run_in_parallel
from quotemill.settings import INDICATOR_WINDOW_SECONDS, LIVE_WATERMARK_DELAY_MS
from quotemill.sources.tables import BY_DAY, AppendTable, KeyedTable, TableLayout
from quotemill.streaming.job import StreamJob

WINDOW_AVERAGES = TableLayout(
    "symbol string, bucket_start timestamp, price_count bigint, current_price double, sma double",
    order=("symbol", "bucket_start"),
    partitions=BY_DAY,
    time="bucket_start",
)
OPEN_WINDOW_TICKS = TableLayout(
    "tick_id bigint, symbol string, event_time timestamp, price double"
)
DROPPED_TICK_COUNTS = TableLayout("symbol string, count bigint")


class ClosedWindows(StreamJob):
    """Computes window averages as a live run would, dropping late ticks for closed windows.

    Each symbol has its own watermark, which advances tick by tick. Spark's watermark is global and
    advances only between batches, so its result would depend on micro-batch boundaries.

    State is stored in the ``open_ticks`` table. A symbol's latest tick is always in an open window,
    so that table also provides the symbol's maximum event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = INDICATOR_WINDOW_SECONDS,
        disorder_ms: int = LIVE_WATERMARK_DELAY_MS,
    ):
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        self.disorder_ms = disorder_ms
        self.closed = AppendTable(spark, f"{folder}/closed", WINDOW_AVERAGES)
        self.drops = AppendTable(spark, f"{folder}/drops", DROPPED_TICK_COUNTS)
        self.open_ticks = KeyedTable(spark, f"{folder}/open_ticks", OPEN_WINDOW_TICKS)

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return filter_usable_ticks(ticks).select(*self.open_ticks.schema.names)

    def process(self, batch: DataFrame, token: str) -> None:
        # State is written last, so if it has this token, the batch is already fully committed.
        if self.open_ticks.was_written_by(token):
            return
        with cached(self._with_fate(batch.union(self.open_ticks.read()))) as ticks:
            closed = ticks.filter("fate = 'closed'")
            dropped = ticks.filter("fate = 'dropped'")
            run_in_parallel(
                self.spark,
                lambda: self.closed.append(self._averages(closed), token),
                lambda: self.drops.append(dropped.groupBy("symbol").count(), token),
            )
            self.open_ticks.replace(ticks.filter("fate = 'open'"), token)

    def all_windows(self) -> DataFrame:
        """Return final averages for closed windows and partial averages for open ones."""
        return self.closed.read().union(self._averages(self.open_ticks.read()))

    def dropped_ticks(self) -> DataFrame:
        """Return the total number of late ticks dropped per symbol."""
        return (
            self.drops.read()
            .groupBy("symbol")
            .agg(F.sum("count").alias("dropped_ticks"))
        )

    def _with_fate(self, ticks: DataFrame) -> DataFrame:
        max_event_times = ticks.groupBy("symbol").agg(
            F.max("event_time").alias("newest")
        )
        status = first_matching_label(
            {
                "dropped": is_window_closed(
                    "newest_before", self.window_seconds, self.disorder_ms
                ),
                "closed": is_window_closed(
                    "newest", self.window_seconds, self.disorder_ms
                ),
            }
        ).otherwise("open")
        enriched = with_prior_max_event_time(ticks, "symbol").join(
            max_event_times, "symbol"
        )
        return enriched.select(*ticks.columns, status.alias("fate"))

    def _averages(self, ticks: DataFrame) -> DataFrame:
        return window_indicators(ticks, self.window_seconds).select(
            *self.closed.schema.names
        )
