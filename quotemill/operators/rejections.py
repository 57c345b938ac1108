"""Decode errors by topic consumer. Consumers validate differently, so their tables can diverge."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.payloads import (
    DOCUMENT_COLUMN,
    add_pushdown_barrier,
    with_parsed_json,
)
from quotemill.operators import history_rows, serving_rows
from quotemill.operators.messages import (
    PASSTHROUGH_COLUMN,
    ENVELOPE_COLUMNS,
    decode_ticks,
    filter_by_topics,
    filter_rejected,
)
from quotemill.settings import DEFAULT_TOPICS, Topics


def count_errors_by_consumer(
    messages: DataFrame, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    """Count invalid messages by consumer, topic and first error, with their arrival time range."""
    quote_topics = [topics.prices, topics.market_data]
    quote_errors = _find_decode_errors(
        filter_by_topics(messages, *quote_topics),
        signals=decode_ticks,
        serving=partial(serving_rows.decode_price_rows, topics=topics),
        analytics=partial(history_rows.decode_quotes, topics=topics),
    )
    error_dfs = [
        quote_errors.filter(
            (F.col("consumer") != "signals") | (F.col("topic") == topics.prices)
        ),
        _find_decode_errors(
            filter_by_topics(messages, topics.indicators),
            serving=serving_rows.decode_indicator_rows,
            analytics=history_rows.decode_indicator_history,
        ),
        _find_decode_errors(
            filter_by_topics(messages, topics.anomalies),
            serving=serving_rows.decode_anomaly_rows,
            analytics=history_rows.decode_alerts,
        ),
    ]
    return (
        reduce(DataFrame.union, error_dfs)
        .distinct()
        .groupBy("consumer", "topic", "reason")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            F.max("message_id").alias("last_message_id"),
        )
    )


def _find_decode_errors(
    messages: DataFrame, **decoders: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each consumer's errors, chaining the decoders so that payloads are parsed only once."""
    df = add_pushdown_barrier(
        with_parsed_json(messages).select(*ENVELOPE_COLUMNS, "payload", DOCUMENT_COLUMN)
    )
    for consumer, decode in decoders.items():
        decoded = decode(df.withColumn(PASSTHROUGH_COLUMN, F.struct("*")))
        df = decoded.select(f"{PASSTHROUGH_COLUMN}.*", F.col("reason").alias(consumer))
    return filter_rejected(
        df.unpivot(list(ENVELOPE_COLUMNS), list(decoders), "consumer", "reason")
    )
