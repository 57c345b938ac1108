"""File-based and Kafka message brokers with a common publish/subscribe interface.

Jobs publish rows with ``message_id``, ``message_key`` and ``payload`` columns. Subscribers receive
rows with the ``topic_messages`` schema.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.columns import ColumnOrName
from quotemill.sources.inputs import SCHEMAS
from quotemill.sources.tables import AppendTable, TableLayout

TOPIC_PARTITIONS = 3

# Kafka producer settings: wait for all replicas, and send small compressed batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "gzip",
}


def derive_message_id(
    parent_id: ColumnOrName, part: Column, part_bits: int = 20
) -> Column:
    """Build a bit-packed id for one of several messages derived from the same row.

    The id increases with ``parent_id``, which must fit in the bits not reserved for ``part``.
    Overflow fails the job, since the ids would no longer preserve message order.
    """
    overflow_error = F.format_string(
        f"the id %s does not fit in {63 - part_bits} bits", parent_id
    )
    shifted = F.try_multiply(parent_id, F.lit(2**part_bits).cast("bigint"))
    return F.coalesce(shifted, F.raise_error(overflow_error)) + part


def parse_payload_fields(
    messages: DataFrame, schema: str, *passthrough_cols: str
) -> DataFrame:
    """Parse payloads with a DDL ``schema``. They come from this library and need no validation."""
    parsed = messages.select(
        *passthrough_cols, F.from_json("payload", schema).alias("fields")
    )
    return parsed.select(*passthrough_cols, "fields.*")


class Broker(Protocol):
    def publish(self, messages: DataFrame, topic: str, idempotency_key: str) -> None:
        """Publish a micro-batch of messages; ``idempotency_key`` is stable across retries."""

    def subscribe(self, *topics: str) -> DataFrame:
        """Return the messages from the given topics as a single stream."""


class FolderBroker:
    """Broker that stores topics as Parquet folders. A retried batch is published exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def publish(self, messages: DataFrame, topic: str, idempotency_key: str) -> None:
        with_metadata = messages.withColumns(
            {
                "topic": F.lit(topic),
                "partition_no": F.pmod(F.hash("message_key"), F.lit(TOPIC_PARTITIONS)),
                "arrived_at": F.current_timestamp(),
            }
        )
        self._log(topic).append(with_metadata, idempotency_key)

    def subscribe(self, *topics: str) -> DataFrame:
        return reduce(DataFrame.union, [self._log(topic).stream() for topic in topics])

    def read(self, *topics: str) -> DataFrame:
        """Read all messages published to the given topics so far."""
        return reduce(DataFrame.union, [self._log(topic).read() for topic in topics])

    def _log(self, topic: str) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/{topic}", TableLayout(SCHEMAS["topic_messages"])
        )


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by a Kafka cluster. Requires Spark's ``spark-sql-kafka`` package.

    Spark's Kafka sink delivers at least once: a retried batch is republished with new offsets.
    ``options`` are passed to both the source and the sink, for example for authentication.
    """

    spark: SparkSession
    servers: str
    starting_offsets: str = "latest"
    group_prefix: str = "quotemill"
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, *topics: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": self.starting_offsets,
            "groupIdPrefix": self.group_prefix,
            **self.options,
        }

    def sink_options(self, topic: str) -> dict[str, str]:
        servers = {"kafka.bootstrap.servers": self.servers}
        return {**servers, "topic": topic, **PRODUCER_OPTIONS, **self.options}

    def publish(self, messages: DataFrame, topic: str, idempotency_key: str) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.sink_options(topic)
        ).save()

    def subscribe(self, *topics: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(*topics)
        )
        return from_kafka_records(reader.load())


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. The key keeps each symbol in one partition."""
    return messages.selectExpr("message_key AS key", "payload AS value")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Offset and partition form an id unique within a topic."""
    return records.select(
        derive_message_id("offset", F.col("partition"), part_bits=14).alias(
            "message_id"
        ),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("arrived_at"),
    )
