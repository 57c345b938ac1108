"""Broker message decoding: shared helpers, the tick decoder and a producer timestamp audit.

Decoders never drop messages. Each message is returned with its decoded columns and a rejection
``reason``, which is null when the message is valid.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clocks import (
    classify_timestamp,
    is_unset,
    resolve_event_time,
    truncate_epoch_ms,
)
from quotemill.functions.columns import first_matching_label
from quotemill.functions.payloads import (
    PayloadField,
    add_pushdown_barrier,
    is_empty,
    is_object,
    keys,
    with_parsed_json,
    with_fields,
)
from quotemill.operators.feeds import TICK_VALUE_COLUMNS
from quotemill.settings import DEFAULT_TOPICS, UNKNOWN_SOURCE, Topics

ENVELOPE_COLUMNS = ("message_id", "topic", "arrived_at")
# Every decoder passes this column through unchanged.
PASSTHROUGH_COLUMN = "_carried"
TICK_COLUMNS = ("symbol", *TICK_VALUE_COLUMNS, "event_ms", "source")


def with_first_error(
    df: DataFrame, columns: Mapping[str, Column], error_conditions: Mapping[str, Column]
) -> DataFrame:
    """Select the decoded ``columns`` and set ``reason`` to the first matching error.

    ``error_conditions`` may reference the decoded columns. Empty payloads and payloads that are
    not JSON objects are always errors. The payload is retained only for invalid messages.
    """
    reason = first_matching_label(
        {"empty": is_empty(), "not_object": ~is_object(), **error_conditions}
    )
    payload = F.when(F.isnotnull("reason"), F.col("payload"))
    decoded = df.withColumns(dict(columns)).withColumn("reason", reason)
    retained_cols = [
        name for name in (*ENVELOPE_COLUMNS, PASSTHROUGH_COLUMN) if name in df.columns
    ]
    return add_pushdown_barrier(
        decoded.select(*retained_cols, *columns, "reason", payload.alias("payload"))
    )


def accepted(decoded: DataFrame, despite: Collection[str] = ()) -> DataFrame:
    """Return decoded rows that have no error, or whose first error is listed in ``despite``."""
    return decoded.filter(F.isnull("reason") | F.col("reason").isin(list(despite)))


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return decoded rows that failed validation."""
    return decoded.filter(F.isnotnull("reason"))


def filter_by_topics(messages: DataFrame, *topics: str) -> DataFrame:
    """Return messages from the given topics."""
    return messages.filter(F.col("topic").isin(*topics))


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Decode tick messages using the signal processor's rules.

    Missing numeric fields use their defaults. A null or non-numeric field invalidates the message
    and is named in ``bad_field``. Timestamps are read as epoch milliseconds regardless of magnitude.
    """
    symbol = PayloadField("symbol")
    source = PayloadField("source")
    numeric_fields = {
        name: PayloadField(name) for name in (*TICK_VALUE_COLUMNS, "timestamp")
    }
    price = numeric_fields["price"]
    timestamp = numeric_fields["timestamp"]
    is_timestamp_unset = timestamp.absent | (F.abs(timestamp.number) < 1)
    columns = {
        "symbol": symbol.text,
        "price": price.number,
        "price_change": numeric_fields["price_change"].number_or(0.0),
        "volume": numeric_fields["volume"].number_or(0.0),
        "high": numeric_fields["high"].number_or(price.number),
        "low": numeric_fields["low"].number_or(price.number),
        "event_ms": F.when(is_timestamp_unset, F.unix_millis("arrived_at")).otherwise(
            truncate_epoch_ms(timestamp)
        ),
        "source": source.text_or(UNKNOWN_SOURCE),
        "bad_field": first_matching_label(
            {name: field.is_unsound for name, field in numeric_fields.items()}
        ),
    }
    error_conditions = {
        "no_symbol": symbol.is_falsy,
        "no_price": price.text.isNull(),
        "bad_number": F.isnotnull("bad_field"),
    }
    parsed = with_fields(
        with_parsed_json(messages), keys("symbol", "source", *numeric_fields)
    )
    return with_first_error(parsed, columns, error_conditions)


def parsed_ticks(messages: DataFrame) -> DataFrame:
    """Return one typed row per valid tick message, deduplicating redeliveries."""
    return (
        accepted(decode_ticks(messages)).select("message_id", *TICK_COLUMNS).distinct()
    )


def build_dead_letters(messages: DataFrame) -> DataFrame:
    """Return one row per rejected tick message, with its reason, payload and delivery count."""
    bad_field = F.when(F.col("reason") == "bad_number", F.col("bad_field"))
    return (
        filter_rejected(decode_ticks(messages))
        .groupBy("message_id", "reason", bad_field.alias("bad_field"), "payload")
        .agg(F.count("*").alias("deliveries"))
    )


def audit_timestamps(messages: DataFrame, topics: Topics = DEFAULT_TOPICS) -> DataFrame:
    """Report the message count and resolved event time range per topic and timestamp category."""

    def build_audit_struct(field: PayloadField) -> Column:
        return F.struct(
            classify_timestamp(field).alias("reading"),
            resolve_event_time(field).alias("time"),
        )

    sent_at = PayloadField("timestamp")
    processed_at = PayloadField("processed_at")
    uses_processed_at = (F.col("topic") == topics.indicators) & ~is_unset(processed_at)
    audit = F.when(uses_processed_at, build_audit_struct(processed_at)).otherwise(
        build_audit_struct(sent_at)
    )
    return (
        with_fields(with_parsed_json(messages), keys("timestamp", "processed_at"))
        .filter(is_object())
        .withColumn("clock", audit)
        .select("message_id", "topic", "clock.*")
        .distinct()
        .groupBy("topic", "reading")
        .agg(
            F.count("*").alias("messages"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
