"""Jobs that load the serving store and the analytics history, in full or one table at a time.

Message loaders write a receipt for each message under ``<output>/loaders``, including the
rejection reason if there is one.
"""

from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.symbols import has_symbol
from quotemill.operators import history_rows
from quotemill.operators.messages import filter_by_topics
from quotemill.operators.quotes import get_last_complete_day
from quotemill.session import new_work_folder
from quotemill.sources.inputs import read_table, stream_table, resolve_topics
from quotemill.streaming.compaction import CompactedHistory
from quotemill.streaming.job import AppendJob
from quotemill.streaming.latest import LatestPrices
from quotemill.streaming.stores import AnalyticsStore, ServingStore

AnyStore = TypeVar("AnyStore", ServingStore, AnalyticsStore)


def serving_store_job(
    spark: SparkSession, data_dir: str, output: str | None = None, create: bool = False
) -> DataFrame:
    """Load all topics into the serving store and return row counts per table and symbol.

    Prices and indicators are validated and upserted; anomalies are appended. Rejected messages and
    those from unknown topics get a receipt with the reason. All tables must already exist at
    ``output`` unless ``create`` is set.
    """
    store = ServingStore(spark, output or new_work_folder(spark, "serving"))
    if create or not output:
        store.create()
    loader = store.loader(topics=resolve_topics(spark, data_dir))
    loader.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return store.row_counts()


def analytics_store_job(
    spark: SparkSession, data_dir: str, output: str | None = None, create: bool = False
) -> DataFrame:
    """Load all topics into the analytics history and return row counts per topic, table and symbol.

    The five tables are append-only, partitioned by month and sorted by symbol and time. A message
    can populate several tables, depending on which fields it has. Missing tables at ``output``
    trigger a warning unless ``create`` is set.
    """
    store = AnalyticsStore(spark, output or new_work_folder(spark, "analytics"))
    if create or not output:
        store.create()
    topics = resolve_topics(spark, data_dir)
    store.loader(topics=topics).catch_up(
        stream_table(spark, data_dir, "topic_messages")
    )
    return store.row_counts(topics)


def prices_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ticks and market data into the price table, keeping the last message per key.

    Returns one row per symbol, time and source. Values are rounded to decimals from their original
    text, and zero means unknown. A message that violates a constraint never overwrites a row.
    """
    store = _load_table(ServingStore, "prices", spark, data_dir, output)
    return store.prices.read().drop("message_id")


def stored_latest_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the keyed price table and return the latest row for each symbol.

    These are the served prices: validated, rounded to the table's scale and including polled coins.
    """
    store = _load_table(ServingStore, "prices", spark, data_dir, output)
    return store.newest_prices.read().filter(has_symbol()).drop("message_id")


def indicators_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert readings into the indicator table, keeping the last message per key.

    Returns one row per symbol and processing time, with exact decimal values. Readings with an RSI
    outside 0 to 100 are rejected.
    """
    store = _load_table(ServingStore, "indicators", spark, data_dir, output)
    return store.indicators.read().drop("message_id")


def anomalies_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append alerts to the serving store with severity, description and the full message.

    Returns one row per accepted message; redeliveries are deduplicated. Only volatility spikes get
    high severity, regardless of the severity set by the producer.
    """
    store = _load_table(ServingStore, "anomalies", spark, data_dir, output)
    return store.anomalies.read()


def raw_prices_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append ticks and market data to the raw price history, normalising timestamp units.

    Returns one row per accepted message. Epoch values above 1e12 are read as milliseconds and all
    others as seconds. Invalid timestamps fall back to the arrival time.
    """
    store = _load_table(AnalyticsStore, "prices_raw", spark, data_dir, output)
    return store.prices_raw.read(with_partitions=True).drop("origin")


def indicator_history_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append indicator messages to the analytics history, preserving zero values.

    Returns one row per accepted message, using the history's column names. Unlike in the serving
    store, ranges are not validated and rows are never overwritten.
    """
    store = _load_table(AnalyticsStore, "indicator_history", spark, data_dir, output)
    return store.indicator_history.read()


def anomaly_history_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append alerts to the analytics history with a confidence score and a normalised timestamp.

    Returns one row per accepted message, with the full message in ``metadata``. Confidence
    defaults to 0.8 when missing.
    """
    store = _load_table(AnalyticsStore, "anomaly_history", spark, data_dir, output)
    return store.anomaly_history.read()


def quote_analytics_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append one analytics row per tick and market snapshot, at the finest granularity.

    Each row is a single-quote candle whose volatility is its absolute 24-hour change. A rerun
    processes only new input files.
    """
    ticks = stream_table(spark, data_dir, "ticks")
    quotes = history_rows.union_quotes(
        ticks, stream_table(spark, data_dir, "market_snapshots")
    )
    return _append_to_history(
        history_rows.build_quote_analytics(quotes), "price_analytics", output
    )


def market_trends_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append a one-hour trend signal per market snapshot and alert.

    Direction and strength are derived from the reported change. A rerun processes only new input
    files.
    """
    snapshots = stream_table(spark, data_dir, "market_snapshots")
    trends = history_rows.union_trends(
        snapshots, stream_table(spark, data_dir, "alert_inbox")
    )
    return _append_to_history(trends, "market_trends", output)


def latest_price_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest price and volume for each symbol as ticks arrive.

    Ordering is by event time, so a late tick never overwrites a newer one. Idle symbols are kept.
    """
    job = LatestPrices(spark, output or new_work_folder(spark, "latest"))
    job.catch_up(history_rows.ticks_to_quotes(stream_table(spark, data_dir, "ticks")))
    return job.latest.read().drop("origin_id")


def history_compaction_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    through: date | None = None,
    final: bool = False,
    prune: bool = False,
) -> DataFrame:
    """Load ticks into the price history in daily batches and compact closed months.

    Loads one batch per UTC arrival date, up to ``through``. With an ``output`` to resume from, the
    latest day is deferred unless the input is ``final``. The small files written by this job are
    retained for downstream streaming readers unless ``prune`` is set. Returns all quotes.
    """
    ticks = read_table(spark, data_dir, "ticks")
    if output and not (through or final):
        through = get_last_complete_day(ticks)
    history = CompactedHistory(spark, output or new_work_folder(spark, "history"))
    history.catch_up(ticks, through)
    if prune:
        history.quotes.prune()
    return history.read()


def _load_table(
    kind: type[AnyStore],
    table: str,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> AnyStore:
    """Load a single table, consuming only its source topics."""
    store = kind(spark, output or new_work_folder(spark, table)).create()
    loader = store.loader(table, topics=resolve_topics(spark, data_dir))
    loader.catch_up(
        filter_by_topics(
            stream_table(spark, data_dir, "topic_messages"), *loader.topics
        )
    )
    return store


def _append_to_history(
    stream_df: DataFrame, table: str, output: str | None
) -> DataFrame:
    """Append a stream of decoded rows to a history table and return the table's contents."""
    spark = stream_df.sparkSession
    store = AnalyticsStore(spark, output or new_work_folder(spark, table))
    AppendJob(
        spark, f"{store.path}/loaders/decoded-{table}", store.tables[table]
    ).catch_up(stream_df)
    return store.tables[table].read()
