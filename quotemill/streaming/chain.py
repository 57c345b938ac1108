"""The end-to-end pipeline, from raw feeds to the dashboard panel."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import TimestampLike
from quotemill.operators.dashboard import panel
from quotemill.operators.serving import DEFAULT_HOURS
from quotemill.session import run_in_parallel
from quotemill.sources.brokers import Broker, FolderBroker
from quotemill.sources.inputs import read_table, stream_table
from quotemill.sources.tables import AppendTable, KeyedTable, TableLayout, Table
from quotemill.streaming.ingest import FeedIngest, PollIngest
from quotemill.streaming.rollups import CandleRollup
from quotemill.streaming.signals import LIVE_SETTINGS, SignalProcessor, SignalSettings
from quotemill.streaming.stores import AnalyticsStore, ServingStore

DASHBOARD_PANEL = TableLayout(
    """symbol string, price double, change_24h double, direction string, rsi double,
    rsi_state string, macd double, macd_state string, critical_alerts bigint""",
    order=("symbol",),
)


@dataclass(frozen=True)
class RawFeeds:
    """Pipeline inputs: the frame and poll streams, and their configuration."""

    frames: DataFrame
    polls: DataFrame
    venue_symbols: DataFrame
    feed_sources: DataFrame
    enabled_sources: Collection[str] | None = None

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        enabled_sources: Collection[str] | None = None,
    ) -> Self:
        """Create the feeds from the input tables in ``data_dir``."""
        return cls(
            stream_table(spark, data_dir, "feed_frames"),
            stream_table(spark, data_dir, "market_polls"),
            read_table(spark, data_dir, "venue_symbols"),
            read_table(spark, data_dir, "feed_sources"),
            enabled_sources,
        )


class MarketStores:
    """Pipeline outputs: the serving and analytics stores, the candles and the dashboard panel."""

    def __init__(self, spark: SparkSession, folder: str):
        self.serving = ServingStore(spark, f"{folder}/serving")
        self.analytics = AnalyticsStore(spark, f"{folder}/analytics")
        self.rollup = CandleRollup(spark, f"{folder}/rollup")
        self.panel = KeyedTable(spark, f"{folder}/panel", DASHBOARD_PANEL)

    @property
    def tables(self) -> dict[str, Table]:
        """All tables, keyed by name."""
        derived = {
            "newest_prices": self.serving.newest_prices,
            "newest_indicators": self.serving.newest_indicators,
            "candles": self.rollup.candles,
            "panel": self.panel,
        }
        return self.serving.tables | self.analytics.tables | derived

    def rows(self, table_name: str, since: date | None = None) -> DataFrame:
        """Read a table with its partition columns, so that time filters can prune partitions."""
        return self.tables[table_name].read(with_partitions=True, since=since)

    def refresh_panel(
        self, as_of: TimestampLike, range_hours: int = DEFAULT_HOURS
    ) -> DataFrame:
        """Rebuild the ``panel`` table from the serving store and return it."""
        prices = self.serving.price_rows(newest_only=True)
        readings = self.serving.reading_rows(newest_only=True)
        panel_df = panel(
            prices, readings, self.serving.anomaly_rows(), as_of, range_hours
        )
        return self.panel.replace(panel_df).read()


class MarketPipeline:
    """Ingests frames and polls into topics, computes signals, loads the stores and builds candles.

    Each stage has its own checkpoint under ``folder``, so the pipeline resumes where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker | None = None,
        settings: SignalSettings = LIVE_SETTINGS,
    ):
        self.spark = spark
        self.folder = folder
        self.topics = settings.topics
        self.broker = broker or FolderBroker(spark, f"{folder}/topics")
        self.stores = MarketStores(spark, folder)
        self.signals = SignalProcessor(
            spark, f"{folder}/signals", self.broker, settings
        )
        self.serving_loader = self.stores.serving.create().loader(topics=self.topics)
        self.analytics_loader = self.stores.analytics.create().loader(
            topics=self.topics
        )

    def start(
        self, feeds: RawFeeds | None, every: str, store_every: str
    ) -> Iterator[StreamingQuery]:
        """Run all stages continuously, yielding each streaming query as soon as it starts.

        Without ``feeds``, external producers must publish the ticks and market data.
        """
        if feeds:
            yield self._feed_ingest(feeds).start(feeds.frames, every=every)
            yield self._poll_ingest().start(feeds.polls, every=every)
        yield from self.signals.start(self.broker.subscribe(self.topics.prices), every)
        yield self.serving_loader.start(self._all_topics(), every=store_every)
        yield self.analytics_loader.start(self._all_topics(), every=store_every)
        yield self.stores.rollup.start(self._stored_quotes(), every=store_every)

    def catch_up(self, feeds: RawFeeds, final: bool = False) -> Self:
        """Process all available data through every stage. If ``final``, also flush open windows."""

        def produce_ticks_and_signals() -> None:
            self._feed_ingest(feeds).catch_up(feeds.frames)
            self.signals.catch_up(self.broker.subscribe(self.topics.prices), final)

        def produce_market_data() -> None:
            self._poll_ingest().catch_up(feeds.polls)

        def load_history_and_candles() -> None:
            self.analytics_loader.catch_up(self._all_topics())
            self.stores.rollup.catch_up(self._stored_quotes())

        def load_serving_store() -> None:
            self.serving_loader.catch_up(self._all_topics())

        run_in_parallel(self.spark, produce_ticks_and_signals, produce_market_data)
        run_in_parallel(self.spark, load_history_and_candles, load_serving_store)
        return self

    def growing_tables(self) -> list[AppendTable]:
        """Return the append-only tables, which add a folder with every micro-batch."""
        consumers = (self.signals.intake, self.serving_loader, self.analytics_loader)
        return [
            *(
                table
                for table in self.stores.tables.values()
                if isinstance(table, AppendTable)
            ),
            *(consumer.receipts for consumer in consumers),
            *(job.late for job in self.signals.windowed),
            self.signals.ticks,
        ]

    def _feed_ingest(self, feeds: RawFeeds) -> FeedIngest:
        return FeedIngest(
            self.spark,
            f"{self.folder}/feeds",
            self.broker,
            feeds.venue_symbols,
            feeds.feed_sources,
            feeds.enabled_sources,
            self.topics.prices,
        )

    def _poll_ingest(self) -> PollIngest:
        return PollIngest(
            self.spark, f"{self.folder}/polls", self.broker, self.topics.market_data
        )

    def _all_topics(self) -> DataFrame:
        return self.broker.subscribe(*self.topics.names)

    def _stored_quotes(self) -> DataFrame:
        return self.stores.analytics.quotes(streaming=True)
