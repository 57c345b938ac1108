"""Jobs that incrementally maintain candles and price aggregates under arbitrarily late ticks.

State is held in the stored tables, so there is no watermark and late ticks are never dropped.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import HOUR, MINUTE, floor_time, utc_date
from quotemill.operators.candles import (
    STORED_PERIODS,
    candles,
    aggregate_candles,
    validate_periods,
    merge_candles,
    price_aggregates,
)
from quotemill.operators.history_rows import ticks_to_quotes
from quotemill.operators.quotes import filter_usable_ticks
from quotemill.session import checkpoint_dataframe, run_in_parallel
from quotemill.sources.files import Folder
from quotemill.sources.tables import (
    BY_DAY,
    BY_MONTH,
    AppendTable,
    KeyedTable,
    TableLayout,
)
from quotemill.streaming.job import StreamJob

_BOUNDARY_QUOTE_TYPE = "struct<event_time:timestamp, from_snapshot:boolean, origin_id:bigint, price:double>"
_CANDLE_COLUMNS = f"""
    symbol string, period_minutes int, period_start timestamp, open_price double,
    close_price double, high_price double, low_price double, avg_price double, volume double,
    volatility double, quote_count bigint, opening {_BOUNDARY_QUOTE_TYPE}, closing {_BOUNDARY_QUOTE_TYPE}"""
_CANDLE_ORDER = ("symbol", "period_minutes", "period_start")

CANDLES = TableLayout(
    _CANDLE_COLUMNS, order=_CANDLE_ORDER, partitions=BY_DAY, time="period_start"
)
MERGED_CANDLES = TableLayout(
    f"{_CANDLE_COLUMNS}, loads int, last_load date",
    order=_CANDLE_ORDER,
    partitions=BY_MONTH,
    time="period_start",
    rebalanced=False,
)
PRICE_AGGREGATES = TableLayout(
    """symbol string, window_start timestamp, window_end timestamp, avg_price double,
    min_price double, max_price double, total_volume double, price_change double""",
    order=("symbol", "window_start"),
    partitions=BY_DAY,
    time="window_start",
)
CONTRIBUTIONS = TableLayout(
    """tick_id bigint, symbol string, event_time timestamp, source string, price double,
    volume double""",
    order=("event_time",),
    partitions=BY_DAY,
    rebalanced=False,
)


class CandleRollup(StreamJob):
    """Merges a stream of quotes into the ``candles`` table, which has one row per candle."""

    def __init__(
        self, spark: SparkSession, folder: str, periods: Sequence[int] = STORED_PERIODS
    ):
        super().__init__(spark, folder)
        validate_periods(periods)
        self.periods = periods
        self.candles = KeyedTable(spark, f"{folder}/candles", CANDLES)

    def prepare(self, quotes: DataFrame) -> DataFrame:
        return quotes.select(
            "origin", "origin_id", "symbol", "event_time", "price", "volume"
        )

    def process(self, batch: DataFrame, token: str) -> None:
        self.candles.merge(candles(batch, self.periods), token, merge_candles)


class PriceAggregates(StreamJob):
    """Maintains the ``aggregates`` table, accounting for late ticks and corrections.

    A correction can retract a window's minimum or maximum price, which a running aggregate cannot
    undo. Ticks are therefore stored too, and only the windows affected by a batch are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int = HOUR):
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        self.aggregates = KeyedTable(spark, f"{folder}/aggregates", PRICE_AGGREGATES)
        self.ticks = AppendTable(spark, f"{folder}/ticks", CONTRIBUTIONS)

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return filter_usable_ticks(ticks).select(*self.ticks.schema.names)

    def process(self, batch: DataFrame, token: str) -> None:
        window_key = ["symbol", "window_start"]
        window_start = floor_time("event_time", self.window_seconds)
        affected_windows = batch.select(
            "symbol", window_start.alias("event_time")
        ).distinct()
        stored_ticks = (
            self.ticks.read_near(
                affected_windows,
                ["symbol"],
                after=self.window_seconds,
                unless_from=token,
            )
            .withColumn("window_start", window_start)
            .join(affected_windows.toDF(*window_key), window_key, "left_semi")
            .drop("window_start")
        )
        aggregates = price_aggregates(
            batch.unionByName(stored_ticks), self.window_seconds
        )
        run_in_parallel(
            self.spark,
            lambda: self.aggregates.upsert(aggregates, token, window_key),
            lambda: self.ticks.append(batch, token),
        )


class DailyCandleMerge:
    """Merges ticks into hourly ``candles``, one *load* per UTC arrival date, oldest first.

    A completed load writes a success marker and is never reapplied. An interrupted load is
    completed by retrying it with the same idempotency token.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.candles = KeyedTable(spark, f"{folder}/candles", MERGED_CANDLES)
        self._marks = Folder(spark, f"{folder}/finished_loads")

    def finished_loads(self) -> list[date]:
        return [date.fromisoformat(name) for name in self._marks.find("*")]

    def catch_up(self, ticks: DataFrame, end_date: date | None = None) -> Self:
        """Apply loads after the last completed one, up to and including ``end_date`` if given."""
        arrival_date = utc_date("arrived_at")
        if completed_dates := self.finished_loads():
            next_day = datetime.combine(
                completed_dates[-1] + timedelta(days=1), time.min, UTC
            )
            ticks = ticks.filter(F.col("arrived_at") >= next_day)
        if end_date:
            ticks = ticks.filter(arrival_date <= end_date)
        partial_candles = aggregate_candles(
            ticks_to_quotes(ticks), HOUR // MINUTE, arrival_date.alias("last_load")
        )
        partial_candles = checkpoint_dataframe(
            partial_candles.withColumn("loads", F.lit(1))
        )
        for (load_date,) in sorted(
            partial_candles.select("last_load").distinct().collect()
        ):
            self.candles.merge(
                partial_candles.filter(F.col("last_load") == load_date),
                str(load_date),
                _merge_loads,
            )
            self._marks.make(str(load_date))
        return self


def _merge_loads(parts: DataFrame) -> DataFrame:
    load_count = F.sum("loads").alias("loads")
    last_load = F.max("last_load").alias("last_load")
    return merge_candles(parts, load_count, last_load)
