"""Topic consumers that deduplicate messages, route them by topic and record each outcome."""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.payloads import is_object, with_parsed_json
from quotemill.operators.messages import (
    ENVELOPE_COLUMNS,
    filter_by_topics,
    filter_rejected,
)
from quotemill.session import (
    cached,
    materialise_caches,
    run_in_parallel,
    ensure_parallelism,
)
from quotemill.settings import DEFAULT_TOPICS, Topics
from quotemill.sources.tables import (
    BY_DAY,
    AppendTable,
    KeyedTable,
    TableLayout,
    conform_to_schema,
)
from quotemill.streaming.job import StreamJob

logger = logging.getLogger(__name__)

UNKNOWN_TOPIC = "unknown_topic"

RECEIPTS = TableLayout(
    "message_id bigint, topic string, arrived_at timestamp, reason string, payload string",
    order=("arrived_at",),
    partitions=BY_DAY,
    time="arrived_at",
)
PROGRESS = TableLayout(
    """topic string, partition_no int, routed boolean, deliveries bigint, processed bigint,
    skipped bigint, errors bigint, last_data_time timestamp"""
)

Transform = Callable[[DataFrame], DataFrame]
Sink = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Route:
    """A decoder for a set of topics, and the sinks that receive its rows and the write token."""

    topics: Sequence[str]
    decode: Transform
    sinks: Sequence[Sink]


class MessageConsumer(StreamJob):
    """Decodes and routes a message stream without failing on invalid or unrouted messages.

    Every message is recorded in the ``receipts`` table, with its reason and payload if rejected.
    Receipts are also used to deduplicate redeliveries: a duplicate keeps the original arrival time,
    so only that time range is scanned. This works for any delay and needs no in-memory state.
    """

    def __init__(self, spark: SparkSession, folder: str, routes: Sequence[Route]):
        super().__init__(spark, folder)
        self.routes = routes
        self.topics = [topic for route in routes for topic in route.topics]
        self.receipts = AppendTable(spark, f"{folder}/receipts", RECEIPTS)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*ENVELOPE_COLUMNS, "payload")

    def process(self, batch: DataFrame, token: str) -> None:
        existing_receipts = self.receipts.read_near(
            batch, ["message_id"], unless_from=token
        )
        new_messages = ensure_parallelism(batch).join(
            existing_receipts, ["topic", "message_id"], "left_anti"
        )
        with ExitStack() as cache_stack:
            # Cache raw payloads only while decoding; deduplication runs on the decoded rows.
            with cached(new_messages):
                materialise_caches(new_messages)
                unrouted = new_messages.filter(~F.col("topic").isin(self.topics))
                results = [
                    route.decode(filter_by_topics(new_messages, *route.topics))
                    for route in self.routes
                ]
                results.append(unrouted.withColumn("reason", F.lit(UNKNOWN_TOPIC)))
                results = [
                    cache_stack.enter_context(cached(df.distinct())) for df in results
                ]
                materialise_caches(*results)
            # Two routes may append to the same table, so each needs its own idempotency token.
            writes = [
                partial(sink, results[route_index], f"{token}-{route_index}")
                for route_index, route in enumerate(self.routes)
                for sink in route.sinks
            ]
            run_in_parallel(
                self.spark, *writes, partial(self._acknowledge, results, token)
            )

    def rejects(self) -> DataFrame:
        """Return all invalid and unrouted messages with their rejection reason and payload."""
        return filter_rejected(self.receipts.read())

    def counts(self) -> DataFrame:
        """Return cumulative counts of processed, failed and skipped messages per topic."""
        reason = F.col("reason")
        return (
            self.receipts.read()
            .groupBy("topic")
            .agg(
                F.count_if(reason.isNull()).alias("processed"),
                F.count_if(reason != UNKNOWN_TOPIC).alias("failed"),
                F.count_if(reason == UNKNOWN_TOPIC).alias("skipped"),
            )
        )

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all available data, then log totals across runs if INFO logging is enabled."""
        super().catch_up(*streams)
        if logger.isEnabledFor(logging.INFO):
            totals = self.counts().groupBy().sum().fillna(0).first()
            logger.info("%s: %d processed, %d failed, %d skipped", self.folder, *totals)
        return self

    def _acknowledge(self, results: Sequence[DataFrame], token: str) -> None:
        receipts = [conform_to_schema(df, self.receipts.schema) for df in results]
        self.receipts.append(reduce(DataFrame.union, receipts), token)


class TopicProgress(StreamJob):
    """Counts deliveries per topic and partition, overwriting the ``counters`` table each batch."""

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, topics: Topics = DEFAULT_TOPICS
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.counters = KeyedTable(spark, f"{folder}/counters", PROGRESS)

    def prepare(self, messages: DataFrame) -> DataFrame:
        is_readable = F.col("readable")
        is_routed = F.col("routed")
        return (
            with_parsed_json(messages)
            .withColumn("readable", is_object())
            .withColumn("routed", F.col("topic").isin(*self.topics.names))
            .groupBy("topic", "partition_no", "routed")
            .agg(
                F.count("*").alias("deliveries"),
                F.count_if(is_readable & is_routed).alias("processed"),
                F.count_if(is_readable & ~is_routed).alias("skipped"),
                F.count_if(~is_readable).alias("errors"),
                F.max(F.when(is_readable & is_routed, F.col("arrived_at"))).alias(
                    "last_data_time"
                ),
            )
        )

    def process(self, batch: DataFrame, token: str) -> None:
        self.counters.replace(batch, token)
