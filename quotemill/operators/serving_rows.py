"""Decode messages into serving rows with exact decimals, strict timestamps and constraint checks.

Unlike the analytics history, the serving store treats a numeric value of zero as null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clocks import parse_strict_epoch_ms
from quotemill.functions.labels import (
    alert_type_or_unknown,
    alert_description,
    alert_severity,
)
from quotemill.functions.payloads import (
    PayloadField,
    keys,
    with_parsed_json,
    with_fields,
    with_fields_by_layout,
)
from quotemill.operators.messages import with_first_error
from quotemill.settings import DEFAULT_TOPICS, POLL_SOURCE, UNKNOWN_SOURCE, Topics

# Column types and length limits of the serving tables.
AMOUNT_TYPE = "decimal(20,8)"
PERCENT_TYPE = "decimal(10,4)"
MAX_SYMBOL_LENGTH = 20
MAX_SOURCE_LENGTH = 50
MAX_ALERT_TYPE_LENGTH = 50

PRICE_DECIMAL_TYPES = {
    "price": AMOUNT_TYPE,
    "volume": AMOUNT_TYPE,
    "high_24h": AMOUNT_TYPE,
    "low_24h": AMOUNT_TYPE,
    "change_24h": PERCENT_TYPE,
}
INDICATOR_DECIMAL_TYPES = {
    "sma": AMOUNT_TYPE,
    "ema": AMOUNT_TYPE,
    "rsi": PERCENT_TYPE,
    "macd": AMOUNT_TYPE,
    "bollinger_upper": AMOUNT_TYPE,
    "bollinger_lower": AMOUNT_TYPE,
}


def decode_price_rows(
    messages: DataFrame, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    """Decode tick and market data messages into price table rows."""
    common_paths = keys("symbol", "timestamp", "source")
    tick_paths = keys(
        "price", "volume", high_24h="high", low_24h="low", change_24h="price_change"
    )
    market_data_paths = keys(
        price="current_price",
        volume="volume_24h",
        high_24h="current_price",
        low_24h="current_price",
        change_24h="price_change_24h",
    )
    layouts = {
        topics.prices: common_paths | tick_paths,
        topics.market_data: common_paths | market_data_paths,
    }
    columns = {
        "symbol": PayloadField("symbol").text_or(""),
        "event_time": parse_strict_epoch_ms(
            PayloadField("timestamp"), F.timestamp_micros(F.lit(0))
        ),
        "source": PayloadField("source").text_or(default_source(topics)),
        **_parse_decimals(PRICE_DECIMAL_TYPES),
    }
    error_rules = {
        **_common_error_rules(PRICE_DECIMAL_TYPES),
        "source_length": F.length("source") > MAX_SOURCE_LENGTH,
        "price_not_positive": F.isnull("price") | (F.col("price") <= 0),
        "volume_negative": PayloadField("volume").number < 0,
    }
    parsed_messages = with_fields_by_layout(
        with_parsed_json(messages), "topic", layouts
    )
    return with_first_error(parsed_messages, columns, error_rules)


def decode_indicator_rows(messages: DataFrame) -> DataFrame:
    """Decode indicator messages into indicator table rows."""
    columns = {
        "symbol": PayloadField("symbol").text_or(""),
        "event_time": parse_strict_epoch_ms(
            PayloadField("processed_at"), F.col("arrived_at")
        ),
        **_parse_decimals(INDICATOR_DECIMAL_TYPES),
    }
    error_rules = {
        **_common_error_rules(INDICATOR_DECIMAL_TYPES),
        "rsi_range": ~PayloadField("rsi").number.between(0, 100),
    }
    paths = keys("symbol", "processed_at", *INDICATOR_DECIMAL_TYPES)
    return with_first_error(
        with_fields(with_parsed_json(messages), paths), columns, error_rules
    )


def decode_anomaly_rows(messages: DataFrame) -> DataFrame:
    """Decode alert messages into anomaly table rows, keeping the raw payload as ``metadata``."""
    symbol = PayloadField("symbol")
    alert_type = PayloadField("alert_type")
    columns = {
        "symbol": symbol.text_or(""),
        "alert_type": alert_type_or_unknown(alert_type.text),
        "description": alert_description(alert_type.text, symbol.text),
        "severity": alert_severity(alert_type.text),
        "event_time": parse_strict_epoch_ms(
            PayloadField("timestamp"), F.col("arrived_at")
        ),
        "metadata": F.col("payload"),
    }
    error_rules = {
        **_common_error_rules({}),
        "alert_type_null": alert_type.is_null,
        "alert_type_not_text": ~alert_type.absent & ~alert_type.is_string,
        "alert_type_length": F.length("alert_type") > MAX_ALERT_TYPE_LENGTH,
    }
    paths = keys("symbol", "alert_type", "timestamp")
    return with_first_error(
        with_fields(with_parsed_json(messages), paths), columns, error_rules
    )


def default_source(topics: Topics) -> Column:
    """Return the fallback source for tick or market data messages that do not specify one."""
    return F.when(F.col("topic") == topics.market_data, POLL_SOURCE).otherwise(
        UNKNOWN_SOURCE
    )


def _parse_decimals(decimal_types: Mapping[str, str]) -> dict[str, Column]:
    """Cast nonzero fields from text to decimal directly; casting via double would misround ties."""
    return {
        name: F.when(
            PayloadField(name).number != 0,
            PayloadField(name).text.try_cast(decimal_type),
        )
        for name, decimal_type in decimal_types.items()
    }


def _common_error_rules(decimal_types: Mapping[str, str]) -> dict[str, Column]:
    error_rules = {
        "symbol_null": PayloadField("symbol").is_null,
        "symbol_length": F.length("symbol") > MAX_SYMBOL_LENGTH,
        "bad_time": F.isnull("event_time"),
    }
    for name in decimal_types:
        field = PayloadField(name)
        error_rules[f"bad_{name}"] = field.is_garbled
        error_rules[f"{name}_overflow"] = (field.number != 0) & F.isnull(name)
    return error_rules
