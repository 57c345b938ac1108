"""Small-file compaction for append-only tables."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.numbers import finite_or
from quotemill.functions.times import utc_date
from quotemill.operators.quotes import filter_finite_price_ticks
from quotemill.sources.files import Folder
from quotemill.sources.tables import BY_MONTH, AppendTable, TableLayout

PRICE_HISTORY = TableLayout(
    """tick_id bigint, symbol string, price double, volume double, event_time timestamp,
    source string""",
    order=("symbol", "event_time"),
    partitions=BY_MONTH,
)


class CompactedHistory:
    """Appends ticks to the ``quotes`` table, one load per UTC arrival date, oldest first.

    After each load, earlier months that have new rows are compacted. A completed load writes a
    success marker. An interrupted load is retried with the same token.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.quotes = AppendTable(spark, f"{folder}/quotes", PRICE_HISTORY)
        self._marks = Folder(spark, f"{folder}/finished_loads")

    def catch_up(self, ticks: DataFrame, end_date: date | None = None) -> Self:
        """Run the pending daily loads, up to and including ``end_date`` if given."""
        for (day,) in sorted(ticks.select(utc_date("arrived_at")).distinct().collect()):
            if day <= (end_date or date.max) and not self._marks.exists(str(day)):
                self.load(ticks, day)
        return self

    def load(self, ticks: DataFrame, day: date) -> None:
        """Idempotently append the quotes that arrived on ``day``, then compact."""
        start = datetime.combine(day, time.min, UTC)
        arrival = F.col("arrived_at")
        day_ticks = ticks.filter(
            (arrival >= start) & (arrival < start + timedelta(days=1))
        )
        quotes = filter_finite_price_ticks(day_ticks).withColumn(
            "volume", finite_or("volume", 0.0)
        )
        self.quotes.append(quotes, str(day)).compact(day)
        self._marks.make(str(day))

    def read(self) -> DataFrame:
        """Read all quotes with their month and a ``compacted`` flag for that month."""
        is_compacted = F.col("yyyymm").isin(self.quotes.compacted_months())
        return self.quotes.read(with_partitions=True).withColumn(
            "compacted", is_compacted
        )


class TableMaintenance:
    """Periodically compacts and prunes tables that active streams read and write.

    A maintenance run is deferred until every stream has completed a micro-batch that started after
    the previous run. By then, the writes visible in that run can no longer be retried and every
    consumer has read them, so they are compacted in this run and pruned in the next.
    """

    def __init__(self, tables: Sequence[AppendTable], pause: timedelta):
        self._seen = {table: set() for table in tables}
        self._pause = pause
        self._last_sweep = datetime.now(UTC)

    def run_if_due(self, queries: Sequence[StreamingQuery]) -> None:
        now = datetime.now(UTC)
        if now - self._last_sweep < self._pause or not all(
            map(self._has_moved_on, queries)
        ):
            return
        for table, committed_leaves in self._seen.items():
            self._seen[table] = (
                table.prune().compact(now.date(), among=committed_leaves).leaves()
            )
        self._last_sweep = datetime.now(UTC)

    def _has_moved_on(self, query: StreamingQuery) -> bool:
        progress = query.lastProgress
        return (
            bool(progress)
            and datetime.fromisoformat(progress.timestamp) > self._last_sweep
        )
