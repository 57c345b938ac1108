"""Tumbling event-time windows with table-backed state, so batch operators can compute them.

Each micro-batch is unioned with the buffered ticks. Windows that the watermark has passed go to
the batch operator, and the remaining ticks stay buffered. The watermark advances once per
micro-batch, so no tick is late because of another in the same batch. Window numbers are computed
from integer milliseconds, so any event time that fits in 64 bits maps to a window.
"""

import logging
from abc import abstractmethod
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.columns import first_matching_label, union_by_name
from quotemill.functions.times import floor_divide
from quotemill.operators.quotes import filter_priced_ticks
from quotemill.operators.skew import salted_join
from quotemill.session import cached, run_in_parallel
from quotemill.sources.files import Folder
from quotemill.sources.tables import BY_DAY, AppendTable, KeyedTable, TableLayout
from quotemill.streaming.job import StreamJob

logger = logging.getLogger(__name__)

TICK_COLUMNS = ("tick_id", "symbol", "event_time", "price", "volume", "arrived_at")


class WindowedJob(StreamJob):
    """Emits each symbol's window once, when event time is ``disorder_ms`` past its end.

    A tick timestamped more than ``max_lead_seconds`` after its arrival is assigned to its window
    as usual, but does not advance the watermark. Otherwise a single timestamp in microseconds
    would close every window for the next 50,000 years.

    ``time_type`` is the type of ``event_time``: ``timestamp``, or ``bigint`` epoch milliseconds.
    The ``late`` table stores ticks that arrived after their window closed or have no event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seconds: int,
        disorder_ms: int,
        max_lead_seconds: int | None,
        time_type: str = "timestamp",
    ):
        super().__init__(spark, folder)
        self.seconds = seconds
        self.disorder_ms = disorder_ms
        self.max_lead_seconds = max_lead_seconds
        self.time_type = time_type
        tick_schema = f"""tick_id bigint, symbol string, event_time {time_type}, price double,
            volume double, arrived_at timestamp, window_no bigint"""
        late_layout = TableLayout(
            f"{tick_schema}, reason string", partitions=BY_DAY, time="arrived_at"
        )
        self.late = AppendTable(spark, f"{folder}/late", late_layout)
        # Besides the buffered ticks, the state holds a marker row for each window flushed early,
        # and one watermark row with the first open window.
        state_layout = TableLayout(f"{tick_schema}, emitted boolean, first_open bigint")
        self._state = KeyedTable(spark, f"{folder}/state", state_layout)
        self._flushes = Folder(spark, f"{folder}/flushes")

    @abstractmethod
    def emit(self, ticks: DataFrame, token: str) -> None:
        """Write the results for complete windows of ticks, identified by ``window_no``."""

    def revise(self, late_ticks: DataFrame, token: str) -> None:
        """Handle late ticks. By default they are dropped from the results with a warning."""
        logger.warning("%s: dropped %d late ticks", self.folder, late_ticks.count())

    def prepare(self, ticks: DataFrame) -> DataFrame:
        window_no = floor_divide(self._event_ms(), self.seconds * 1000).alias(
            "window_no"
        )
        return filter_priced_ticks(ticks).select(*TICK_COLUMNS, window_no)

    def process(self, batch: DataFrame, token: str) -> None:
        # The state is written last, so a batch that has committed it is fully processed.
        if self._state.was_written_by(token):
            return
        self._finish_flush()
        state = self._state.read()
        window_no = F.col("window_no")
        prev_first_open, any_emitted = (None, None)
        if not self._state.is_blank():
            prev_first_open, any_emitted = state.agg(
                F.max("first_open"), F.max("emitted")
            ).first()
        with cached(batch):
            classified_ticks = self._with_reason(
                batch, prev_first_open, state if any_emitted else None
            )
            first_open, late_count = classified_ticks.agg(
                F.greatest(self._first_open(), F.lit(prev_first_open)),
                F.count("reason"),
            ).first()
            ticks = union_by_name(
                [
                    classified_ticks.filter("reason IS NULL"),
                    state.filter("tick_id IS NOT NULL"),
                ]
            )
            is_closed = F.coalesce(window_no < F.lit(first_open), F.lit(False))
            steps = [partial(self.emit, ticks.filter(is_closed), token)]
            if late_count:
                late_ticks = classified_ticks.filter("reason IS NOT NULL")
                steps.append(partial(self.late.append, late_ticks, token))
                steps.append(partial(self.revise, late_ticks, token))
            run_in_parallel(self.spark, *steps)
            retained_state = union_by_name([ticks, state.filter("emitted")]).filter(
                ~is_closed
            )
            watermark_df = batch.sparkSession.range(1, numPartitions=1)
            watermark_df = watermark_df.withColumn(
                "first_open", F.lit(first_open).cast("bigint")
            )
            self._state.replace(
                union_by_name([retained_state, watermark_df]).hint("rebalance"), token
            )

    def flush(self) -> Self:
        """Emit the windows that are still open. The job must have caught up and stopped.

        The watermark is unchanged, so the feed can resume: only flushed windows' ticks become late.
        """
        for token in self._state.current_tokens():
            if not token.endswith("-flushed"):
                self._flushes.make(token)
        self._finish_flush()
        return self

    def _finish_flush(self) -> None:
        """Run or retry any flush requested for the current state."""
        for token in filter(self._flushes.exists, self._state.current_tokens()):
            state = self._state.read()
            buffered_ticks = state.filter("tick_id IS NOT NULL")
            self.emit(buffered_ticks, f"{token}-flushed")
            emitted_windows = buffered_ticks.select(
                "symbol", "window_no", F.lit(True).alias("emitted")
            ).distinct()
            state_metadata = state.filter("tick_id IS NULL")
            self._state.replace(
                union_by_name([state_metadata, emitted_windows]), f"{token}-flushed"
            )

    def _event_ms(self) -> Column:
        return (
            F.unix_millis("event_time")
            if self.time_type == "timestamp"
            else F.col("event_time")
        )

    def _first_open(self) -> Column:
        """Return an aggregate for the first open window, ignoring ticks too far in the future."""
        event_ms = self._event_ms()
        if self.max_lead_seconds is not None:
            is_within_max_lead = (
                event_ms <= F.unix_millis("arrived_at") + self.max_lead_seconds * 1000
            )
            event_ms = F.when(is_within_max_lead, event_ms)
        watermark_ms = F.try_subtract(F.max(event_ms), F.lit(self.disorder_ms))
        return floor_divide(watermark_ms, self.seconds * 1000)

    def _with_reason(
        self, batch: DataFrame, first_open: int | None, state: DataFrame | None
    ) -> DataFrame:
        """Add a ``reason`` column saying why a tick is rejected, or null if it is accepted."""
        is_closed = F.col("window_no") < F.lit(first_open)
        if state is not None:
            emitted_windows = state.filter("emitted").select(
                "symbol", "window_no", "emitted"
            )
            batch = salted_join(batch, emitted_windows, ["symbol", "window_no"], "left")
            is_closed |= F.col("emitted")
        reason = first_matching_label(
            {"no_time": F.isnull("window_no"), "window_closed": is_closed}
        )
        return batch.withColumn("reason", reason).drop("emitted")
