"""Run the full streaming pipeline as a service."""

import itertools
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from quotemill.settings import DEFAULT_TOPICS, LIVE_WATERMARK_DELAY_MS, Topics
from quotemill.sources.brokers import KafkaBroker
from quotemill.streaming.chain import MarketPipeline, RawFeeds
from quotemill.streaming.compaction import TableMaintenance
from quotemill.streaming.monitor import keep_running, log_health, supervised
from quotemill.streaming.signals import SignalSettings

logger = logging.getLogger(__name__)


def run_live(
    spark: SparkSession,
    store_dir: str,
    data_dir: str | None = None,
    every: str = "5 seconds",
    store_every: str = "1 minute",
    disorder_ms: int = LIVE_WATERMARK_DELAY_MS,
    enabled_sources: list[str] | None = None,
    topics: Sequence[str] = DEFAULT_TOPICS.names,
    kafka_servers: str | None = None,
    starting_offsets: str = "earliest",
    refresh_seconds: float = 30,
    refreshes: int | None = None,
    upkeep_minutes: float = 60,
) -> DataFrame:
    """Continuously update signals, stores, candles and the panel until stopped.

    Ticks and market data come from the raw feeds in ``data_dir`` if it is set, otherwise from
    external producers. The four ``topics`` are directories under ``store_dir`` unless
    ``kafka_servers`` is set.

    ``every`` is the micro-batch trigger interval for feeds and signals. The stores use
    ``store_every``, since fewer, larger writes are much cheaper. Each refresh logs the health of
    the streaming queries and rebuilds the panel. Partitions for completed days and months are
    compacted every ``upkeep_minutes``.

    The run ends when a query stops or fails, or after ``refreshes`` refresh cycles, and returns the
    latest panel. Restart with the same ``store_dir`` to resume.
    """
    broker = (
        KafkaBroker(spark, kafka_servers, starting_offsets) if kafka_servers else None
    )
    settings = SignalSettings(Topics(*topics), disorder_ms=disorder_ms)
    pipeline = MarketPipeline(spark, store_dir, broker, settings)
    feeds = RawFeeds.from_folder(spark, data_dir, enabled_sources) if data_dir else None
    maintenance = TableMaintenance(
        pipeline.growing_tables(), timedelta(minutes=upkeep_minutes)
    )
    with supervised() as queries:
        queries.extend(pipeline.start(feeds, every, store_every))
        for _ in itertools.count() if refreshes is None else range(refreshes):
            if not keep_running(queries, refresh_seconds):
                break
            for query in queries:
                log_health(query)
            _run_best_effort(
                "refresh the panel",
                lambda: pipeline.stores.refresh_panel(datetime.now(UTC)),
            )
            _run_best_effort(
                "compact the tables", lambda: maintenance.run_if_due(queries)
            )
    return pipeline.stores.panel.read()


def _run_best_effort(description: str, task: Callable[[], object]) -> None:
    """Run a task, logging I/O and Spark errors so ingestion continues. The next refresh retries."""
    try:
        task()
    except (OSError, Py4JJavaError, PySparkException):
        logger.exception("could not %s", description)
