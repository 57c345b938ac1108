"""Incremental MACD, with exponential moving average (EMA) state persisted across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.quotes import TICK_ORDER, filter_usable_ticks
from quotemill.operators.skew import salted_join
from quotemill.operators.technicals import compute_hourly_macd
from quotemill.session import cached
from quotemill.sources.tables import BY_DAY, AppendTable, KeyedTable, TableLayout
from quotemill.streaming.job import StreamJob

_MACD_COLUMNS = """
    symbol string, hour_start timestamp, prices_seen bigint, ema_12 double, ema_26 double,
    macd_line double, macd_signal double, signal_rest double"""
HOURLY_MACD = TableLayout(
    _MACD_COLUMNS,
    order=("symbol", "hour_start"),
    partitions=BY_DAY,
    time="hour_start",
)
MACD_STATE = TableLayout(
    f"{_MACD_COLUMNS}, reached struct<event_time:timestamp, tick_id:bigint>"
)
LATE_TICKS = TableLayout(
    "tick_id bigint, symbol string, event_time timestamp, price double, arrived_at timestamp",
    partitions=BY_DAY,
    time="arrived_at",
)


class RunningMacd(StreamJob):
    """Updates each symbol's EMAs across batches and upserts hourly values into the ``hours`` table.

    EMA state is stored in a table and updated with the batch operator. A stateful function keyed by
    symbol would cause skew by sending all of a hot symbol's ticks to a single task.

    Ticks may be in any order within a batch. A tick that precedes its symbol's high-water mark
    (``reached``) can no longer be included, and is written to the ``late`` table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = KeyedTable(spark, f"{folder}/hours", HOURLY_MACD)
        self.averages = KeyedTable(spark, f"{folder}/averages", MACD_STATE)
        self.late = AppendTable(spark, f"{folder}/late", LATE_TICKS)

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return filter_usable_ticks(ticks).select(*self.late.schema.names)

    def process(self, batch: DataFrame, token: str) -> None:
        # State is written last, so a batch that has already written it is fully processed.
        if self.averages.was_written_by(token):
            return
        previous_state = None if self.averages.is_blank() else self.averages.read()
        if previous_state is not None:
            batch = salted_join(
                batch, previous_state.select("symbol", "reached"), ["symbol"], "left"
            )
            is_late = (F.struct(*TICK_ORDER) < F.col("reached")).eqNullSafe(True)
            self.late.append(batch.filter(is_late), token)
            batch = batch.filter(~is_late)
        high_water_marks = batch.groupBy("symbol").agg(
            F.max(F.struct(*TICK_ORDER)).alias("reached")
        )
        with cached(compute_hourly_macd(batch, previous_state)) as hourly_macd:
            self.hours.upsert(hourly_macd, token, ["symbol", "hour_start"])
            self.averages.upsert(
                hourly_macd.join(high_water_marks, "symbol"),
                token,
                ["symbol"],
                ["prices_seen"],
            )
