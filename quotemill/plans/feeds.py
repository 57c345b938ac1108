"""Raw feed ingestion jobs and feed health reports."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import failover, feeds, watchlists
from quotemill.operators.quotes import get_max_timestamp
from quotemill.session import apply_json_settings, ensure_parallelism, new_work_folder
from quotemill.sources.brokers import FolderBroker
from quotemill.sources.inputs import read_table, stream_table
from quotemill.streaming.chain import MarketPipeline, RawFeeds
from quotemill.streaming.ingest import (
    FeedIngest,
    PollIngest,
    parse_published_coins,
    parse_published_ticks,
)
from quotemill.streaming.signals import SignalSettings


def feed_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    enabled_sources: list[str] | None = None,
) -> DataFrame:
    """Normalise the raw frames of all venues into canonical ticks and publish them.

    This isolates downstream jobs from venue-specific frame schemas and pair names. Only sources
    that are enabled in ``feed_sources``, or listed in ``enabled_sources``, are published.
    Heartbeats and other non-ticker frames are skipped, and unparseable frames are written to the
    ``unreadable`` table. Returns one row per ticker frame, as read back from the topic.
    """
    output = output or new_work_folder(spark, "feeds")
    broker = FolderBroker(spark, f"{output}/topics")
    venue_symbols = read_table(spark, data_dir, "venue_symbols")
    sources = read_table(spark, data_dir, "feed_sources")
    job = FeedIngest(spark, output, broker, venue_symbols, sources, enabled_sources)
    job.catch_up(stream_table(spark, data_dir, "feed_frames"))
    return parse_published_ticks(broker.read(job.topic))


def market_poll_ingest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split polled market lists into one message per coin and publish them.

    Polls are the fallback for the socket feeds and the only source of market caps. A poll is
    truncated at its first incomplete item. Failed and truncated polls are written to the
    ``faulty`` table. Returns one row per poll and coin, as read back from the topic.
    """
    output = output or new_work_folder(spark, "polls")
    broker = FolderBroker(spark, f"{output}/topics")
    job = PollIngest(spark, output, broker).catch_up(
        stream_table(spark, data_dir, "market_polls")
    )
    return parse_published_coins(broker.read(job.topic))


def feeds_to_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    range_hours: int = 24,
    final: bool = False,
) -> DataFrame:
    """Process raw frames and polls through topics, signals, stores and candles to the dashboard.

    Returns the panel as of the last frame. Open windows persist in ``output`` for the next run,
    unless the input is ``final``. Without an ``output`` the job cannot resume, so all are emitted.
    """
    output_dir = output or new_work_folder(spark, "chain")
    pipeline = MarketPipeline(spark, output_dir, settings=SignalSettings(replay=True))
    pipeline.catch_up(RawFeeds.from_folder(spark, data_dir), final=final or not output)
    as_of = get_max_timestamp(read_table(spark, data_dir, "feed_frames"), "received_at")
    return pipeline.stores.refresh_panel(as_of, range_hours)


def feed_frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticker, non-ticker, malformed and empty frames per venue and day.

    Every frame is counted once, based only on its structure. A rising share of malformed or
    non-ticker frames is the first sign that a venue has changed its format.
    """
    return feeds.count_frame_outcomes(_read_frames(spark, data_dir))


def venue_symbol_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the venue symbols seen in the feeds, to find missing mappings.

    One row per venue and name, with the symbol assigned to its ticks. An unmapped name only has its
    separator removed, so its ticks are not grouped with the same pair from other venues.
    """
    frames = _read_frames(spark, data_dir)
    return feeds.extract_venue_symbols(
        frames, read_table(spark, data_dir, "venue_symbols")
    )


def venue_subscription_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each venue's subscription list from the requested symbols.

    One row per requested symbol and venue, with the venue symbol, if any, and the number of
    requests that include it.
    """
    requests = read_table(spark, data_dir, "symbol_requests")
    return watchlists.build_subscription_plan(
        requests, read_table(spark, data_dir, "venue_symbols")
    )


def priority_source_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the feeds by keeping the best source's ticks per symbol and minute.

    The best source is the enabled one with the lowest priority number that delivered a usable tick
    in that minute. Disabled and unlisted sources are excluded.
    """
    ticks = read_table(spark, data_dir, "ticks")
    return failover.select_best_source_ticks(
        ticks, read_table(spark, data_dir, "feed_sources")
    )


def source_failover_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each symbol failed over to a lower-priority source and when it recovered.

    One row per run of minutes with the same best source, with the previous source. Minutes without
    ticks do not end a run.
    """
    ticks = read_table(spark, data_dir, "ticks")
    return failover.find_failover_episodes(
        ticks, read_table(spark, data_dir, "feed_sources")
    )


def feed_silence_gaps(
    spark: SparkSession,
    data_dir: str,
    timeout_seconds: int = failover.RECEIVE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Find outages in which a feed delivered no ticks for longer than the receive timeout.

    Any tick counts as activity. One row per source and gap; a gap that lasts to the end of the data
    is ``ongoing``.
    """
    return failover.find_delivery_gaps(
        read_table(spark, data_dir, "ticks"), timeout_seconds
    )


def cross_source_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price spread across sources per minute.

    One row per symbol and minute with two or more sources, comparing their last prices. A wide
    spread points to a stale or faulty feed.
    """
    return failover.compute_source_spreads(read_table(spark, data_dir, "ticks"))


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_json_settings(spark)
    return ensure_parallelism(read_table(spark, data_dir, "feed_frames"))
