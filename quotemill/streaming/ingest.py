"""Producers that convert raw feed frames and polls into canonical JSON messages."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.payloads import to_json_object
from quotemill.functions.times import (
    EPOCH_MS_TYPE,
    from_epoch_ms,
    format_iso_time,
    to_epoch_ms,
)
from quotemill.operators.feeds import (
    OTHER_TRAFFIC,
    TICK_VALUE_COLUMNS,
    decode_frames,
    with_canonical_symbol,
)
from quotemill.operators.messages import accepted, filter_rejected
from quotemill.operators.polls import (
    COIN_NUMERIC_FIELDS,
    decode_polls,
    explode_polled_coins,
)
from quotemill.session import cached, ensure_parallelism
from quotemill.settings import DEFAULT_TOPICS
from quotemill.sources.brokers import Broker, derive_message_id, parse_payload_fields
from quotemill.sources.inputs import SCHEMAS
from quotemill.sources.tables import BY_MONTH, AppendTable, TableLayout
from quotemill.streaming.job import StreamJob

PRODUCER_ID = "quotemill-ingest"

UNREADABLE_FRAMES = TableLayout(
    f"{SCHEMAS['feed_frames']}, reason string",
    partitions=BY_MONTH,
    time="received_at",
)
FAILED_POLLS = TableLayout(
    f"{SCHEMAS['market_polls']}, reason string",
    partitions=BY_MONTH,
    time="polled_at",
)


class FeedIngest(StreamJob):
    """Publishes each ticker frame from an enabled source as a tick, keyed by symbol.

    Ticker frames that cannot be parsed go to the ``unreadable`` dead-letter table.
    ``enabled_sources`` overrides the ``enabled`` flags in ``feed_sources``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker,
        venue_symbols: DataFrame,
        feed_sources: DataFrame,
        enabled_sources: Collection[str] | None = None,
        topic: str = DEFAULT_TOPICS.prices,
        producer_id: str = PRODUCER_ID,
    ):
        super().__init__(spark, folder)
        self.broker = broker
        self.topic = topic
        self.producer_id = producer_id
        self.venue_symbols = venue_symbols
        is_enabled = (
            "enabled"
            if enabled_sources is None
            else F.col("source").isin([*enabled_sources])
        )
        self.enabled = feed_sources.filter(is_enabled).select("source")
        self.unreadable = AppendTable(spark, f"{folder}/unreadable", UNREADABLE_FRAMES)

    def process(self, batch: DataFrame, token: str) -> None:
        with cached(decode_frames(ensure_parallelism(batch))) as frames:
            self.broker.publish(self._messages(accepted(frames)), self.topic, token)
            self.unreadable.append(
                frames.filter(F.col("reason") != OTHER_TRAFFIC), token
            )

    def _messages(self, ticks: DataFrame) -> DataFrame:
        payload = to_json_object(
            "symbol",
            *TICK_VALUE_COLUMNS,
            F.col("event_ms").alias("timestamp"),
            "source",
            "frame_id",
            *provenance_columns(self.producer_id),
        )
        enabled_ticks = ticks.join(self.enabled, "source", "left_semi")
        return with_canonical_symbol(enabled_ticks, self.venue_symbols).select(
            F.col("frame_id").alias("message_id"),
            F.col("symbol").alias("message_key"),
            payload.alias("payload"),
        )


class PollIngest(StreamJob):
    """Publishes each coin in a polled market list as market data, keyed by symbol.

    Failed or truncated polls go to the ``faulty`` dead-letter table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker,
        topic: str = DEFAULT_TOPICS.market_data,
        producer_id: str = PRODUCER_ID,
    ):
        super().__init__(spark, folder)
        self.broker = broker
        self.topic = topic
        self.producer_id = producer_id
        self.faulty = AppendTable(spark, f"{folder}/faulty", FAILED_POLLS)

    def process(self, batch: DataFrame, token: str) -> None:
        with cached(decode_polls(ensure_parallelism(batch))) as polls:
            self.broker.publish(
                self._messages(explode_polled_coins(polls)), self.topic, token
            )
            self.faulty.append(filter_rejected(polls), token)

    def _messages(self, coins: DataFrame) -> DataFrame:
        payload = to_json_object(
            F.col("coin").alias("id"),
            "symbol",
            F.col("coin_name").alias("name"),
            *COIN_NUMERIC_FIELDS,
            to_epoch_ms("event_time").alias("timestamp"),
            "source",
            "poll_id",
            "item_no",
            *provenance_columns(self.producer_id),
        )
        return coins.select(
            derive_message_id("poll_id", F.col("item_no")).alias("message_id"),
            F.col("symbol").alias("message_key"),
            payload.alias("payload"),
        )


def provenance_columns(producer_id: str) -> list[Column]:
    """Return the publish time and producer ID columns added to every produced message."""
    return [
        format_iso_time(F.current_timestamp()).alias("produced_at"),
        F.lit(producer_id).alias("producer_id"),
    ]


def parse_published_ticks(messages: DataFrame) -> DataFrame:
    """Parse messages published by :class:`FeedIngest` into typed rows."""
    numeric_fields = ", ".join(f"{name} double" for name in TICK_VALUE_COLUMNS)
    schema = f"frame_id bigint, symbol string, {numeric_fields}, timestamp bigint, source string"
    return parse_payload_fields(messages, schema).withColumnRenamed(
        "timestamp", "event_ms"
    )


def parse_published_coins(messages: DataFrame) -> DataFrame:
    """Parse messages published by :class:`PollIngest` into typed rows."""
    numeric_fields = ", ".join(f"{name} double" for name in COIN_NUMERIC_FIELDS)
    schema = f"""
        poll_id bigint, item_no int, id string, symbol string, name string, {numeric_fields},
        timestamp {EPOCH_MS_TYPE}, source string"""
    return (
        parse_payload_fields(messages, schema)
        .withColumn("timestamp", from_epoch_ms(F.col("timestamp")))
        .withColumnsRenamed(
            {"id": "coin", "name": "coin_name", "timestamp": "event_time"}
        )
    )
