"""Schemas and batch and streaming readers for the input tables.

A table ``name`` is the Parquet file or folder ``<data_dir>/<name>.parquet``. IDs increase in
arrival order. ``event_time`` is set by the producer and ``arrived_at`` by the broker.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.session import (
    MARKET_DATA_TOPIC_SETTING,
    PRICE_TOPIC_SETTING,
    get_max_files_per_batch,
)
from quotemill.settings import DEFAULT_TOPICS, Topics
from quotemill.sources.files import Folder, escape_glob

SCHEMAS = {
    # Decoded but unvalidated quotes. Change (in percent), volume, high and low cover 24 hours.
    "ticks": """
        tick_id bigint, symbol string, price double, price_change double, volume double,
        high double, low double, event_time timestamp, source string, partition_no int,
        arrived_at timestamp""",
    # The broker's log. A redelivered message is an exact duplicate of the original row.
    "topic_messages": """
        message_id bigint, topic string, partition_no int, message_key string, payload string,
        arrived_at timestamp""",
    # Raw socket frames from the venues, as JSON text.
    "feed_frames": "frame_id bigint, venue string, payload string, received_at timestamp",
    # Responses from the market list service; the status is null after a timeout.
    "market_polls": "poll_id bigint, http_status int, body string, polled_at timestamp",
    # Decoded but unvalidated market data per coin.
    "market_snapshots": """
        snapshot_id bigint, coin string, symbol string, coin_name string, current_price double,
        market_cap double, price_change_24h double, volume_24h double, event_time timestamp,
        source string, arrived_at timestamp""",
    # Indicator readings and alerts that external producers send to the stores.
    "indicator_inbox": """
        reading_id bigint, symbol string, sma double, ema double, rsi double, macd double,
        bollinger_upper double, bollinger_lower double, processed_at timestamp,
        arrived_at timestamp""",
    "alert_inbox": """
        alert_id bigint, symbol string, alert_type string, price_change double, price double,
        volume double, mean_volume double, sent_severity string, confidence double,
        event_time timestamp, arrived_at timestamp""",
    # Client watchlists: raw, comma-separated symbols.
    "symbol_requests": """
        request_id bigint, symbols string, lookback_hours int, row_limit int,
        requested_at timestamp""",
    # Configuration: symbol mappings per venue, and enabled feeds (lowest priority value wins).
    "venue_symbols": "venue string, venue_symbol string, symbol string",
    "feed_sources": "source string, venue string, priority int, enabled boolean",
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the input folder."""
    return Folder(spark, data_dir).exists(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in batch mode, inferring the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(_table_path(data_dir, name))


def find_missing_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return declared columns missing from a table's files, which Spark silently reads as null."""
    df = read_table(spark, data_dir, name)
    if not df.inputFiles():
        return []
    file_columns = spark.read.parquet(_table_path(data_dir, name)).columns
    return [column for column in df.columns if column not in file_columns]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, whole_backlog: bool = False
) -> DataFrame:
    """Read a table as a stream of its existing files, followed by new files as they arrive.

    A micro-batch takes all pending files, or the oldest ``spark.quotemill.filesPerBatch`` of them.
    Files are in arrival order, so a job that relies on event-time order must set ``whole_backlog``
    to receive all pending data in one batch and sort it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if not whole_backlog and (max_files := get_max_files_per_batch(spark)):
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source requires a folder unless the path is a glob pattern.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")


def resolve_topics(spark: SparkSession, data_dir: str) -> Topics:
    """Resolve the topic names in ``topic_messages``, two of which are producer-defined.

    Unless set in the session config, the price topic is the lower-case topic ending in
    ``-prices``, and the market data topic is the one ending in ``-market-data``. Raises
    ``ValueError`` if several topics match a suffix.
    """
    suffixes = {
        PRICE_TOPIC_SETTING: "-prices",
        MARKET_DATA_TOPIC_SETTING: "-market-data",
    }
    names = {setting: spark.conf.get(setting, None) for setting in suffixes}
    if unset := [setting for setting in suffixes if not names[setting]]:
        topic = F.col("topic")
        messages = read_table(spark, data_dir, "topic_messages").filter(
            topic == F.lower(topic)
        )
        candidates = [
            F.when(topic.endswith(suffixes[setting]), topic) for setting in unset
        ]
        min_max = messages.agg(
            *(F.array(F.min(col), F.max(col)) for col in candidates)
        ).first()
        for setting, (first, last) in zip(unset, min_max):
            if first != last:
                raise ValueError(
                    f"both {first} and {last} fit; choose a topic with {setting}"
                )
            names[setting] = first
    prices, market_data = names.values()
    return Topics(
        prices or DEFAULT_TOPICS.prices, market_data or DEFAULT_TOPICS.market_data
    )


def _table_path(data_dir: str, name: str) -> str:
    return f"{escape_glob(str(data_dir))}/{name}.parquet"
