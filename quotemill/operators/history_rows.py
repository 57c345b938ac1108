"""Build analytics history rows from raw messages or decoded tables.

Validation is more lenient than in the serving store: zeros and negative prices are kept, and an
invalid timestamp is repaired instead of rejecting the message.

Ticks and market snapshots are normalised to a common *quote* schema: ``origin`` (``tick`` or
``snapshot``), ``origin_id``, ``symbol``, ``event_time``, a finite ``price`` and unvalidated
``volume``, ``high``, ``low``, ``price_change`` and ``market_cap``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clocks import (
    is_unset,
    resolve_event_time,
    parse_epoch_timestamp,
)
from quotemill.functions.labels import (
    VOLATILITY_SPIKE,
    alert_type_or_unknown,
    alert_description,
    alert_severity,
)
from quotemill.functions.numbers import finite_or, is_finite, is_positive
from quotemill.functions.payloads import (
    PayloadField,
    keys,
    with_parsed_json,
    with_fields,
    with_fields_by_layout,
)
from quotemill.functions.symbols import has_symbol
from quotemill.functions.times import HOUR, add_seconds
from quotemill.operators.messages import accepted, with_first_error
from quotemill.operators.quotes import filter_finite_price_ticks
from quotemill.operators.serving_rows import default_source
from quotemill.settings import DEFAULT_TOPICS, Topics

TICK = "tick"
SNAPSHOT = "snapshot"
ALERT = "alert"

# Maps each history column to its field in an indicator message.
INDICATOR_HISTORY_NAMES = {
    "sma_20": "sma",
    "ema_12": "ema",
    "rsi": "rsi",
    "macd_line": "macd",
    "macd_signal": "macd_signal",
    "bollinger_upper": "bollinger_upper",
    "bollinger_lower": "bollinger_lower",
}

# Default confidence scores, and the percent change at which trend strength reaches 1.0.
ANOMALY_CONFIDENCE = 0.8
SNAPSHOT_TREND_CONFIDENCE = 0.8
ALERT_TREND_CONFIDENCE = 0.7
SNAPSHOT_FULL_STRENGTH_PERCENT = 100
ALERT_FULL_STRENGTH_PERCENT = 10
TREND_HOURS = 1


def ticks_to_quotes(ticks: DataFrame) -> DataFrame:
    """Convert ticks to the quote schema."""
    return filter_finite_price_ticks(ticks).withColumns(
        {"origin": F.lit(TICK), "origin_id": F.col("tick_id")}
    )


def snapshots_to_quotes(snapshots: DataFrame) -> DataFrame:
    """Convert market snapshots to the quote schema, upper-casing the coin symbol."""
    return snapshots.filter(has_symbol() & is_finite("current_price")).selectExpr(
        f"'{SNAPSHOT}' AS origin",
        "snapshot_id AS origin_id",
        "upper(symbol) AS symbol",
        "event_time",
        "current_price AS price",
        "volume_24h AS volume",
        "price_change_24h AS price_change",
        "market_cap",
    )


def union_quotes(ticks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union ticks and market snapshots into one batch or streaming DataFrame of quotes."""
    return ticks_to_quotes(ticks).unionByName(
        snapshots_to_quotes(snapshots), allowMissingColumns=True
    )


def build_quote_analytics(quotes: DataFrame) -> DataFrame:
    """Build a one-minute analytics row per quote, with the absolute price change as volatility."""
    price = F.col("price")
    return quotes.select(
        "origin",
        "origin_id",
        "symbol",
        "event_time",
        F.lit(1).alias("period_minutes"),
        price.alias("open_price"),
        price.alias("close_price"),
        finite_or("high", price).alias("high_price"),
        finite_or("low", price).alias("low_price"),
        price.alias("avg_price"),
        finite_or("volume", 0.0).alias("volume"),
        F.abs(finite_or("price_change", 0.0)).alias("volatility"),
    )


def snapshot_trend_direction() -> Column:
    """Return a snapshot's trend direction: ``up`` for a positive price change, else ``down``."""
    return F.when(is_positive("price_change"), "up").otherwise("down")


def build_snapshot_trends(quotes: DataFrame) -> DataFrame:
    """Build a one-hour trend prediction for each quote that came from a market snapshot."""
    return quotes.filter(F.col("origin") == SNAPSHOT).select(
        "origin",
        "origin_id",
        *_trend_columns(
            snapshot_trend_direction(),
            SNAPSHOT_FULL_STRENGTH_PERCENT,
            F.lit(SNAPSHOT_TREND_CONFIDENCE),
        ),
        finite_or("volume", 0.0).alias("volume"),
        finite_or("market_cap", 0.0).alias("market_cap"),
    )


def build_alert_trends(alerts: DataFrame) -> DataFrame:
    """Build a one-hour trend prediction for each alert. Only volatility spikes have a direction.

    Published spikes carry the absolute price change, so they are always classified as bullish.
    The ``signed_change`` column is used instead when it is present.
    """
    change_col = (
        "signed_change" if "signed_change" in alerts.columns else "price_change"
    )
    spike_direction = F.when(is_positive(change_col), "bullish").otherwise("bearish")
    direction = F.when(
        F.col("alert_type") == VOLATILITY_SPIKE, spike_direction
    ).otherwise("sideways")
    return alerts.filter(has_symbol()).select(
        F.lit(ALERT).alias("origin"),
        F.col("alert_id").alias("origin_id"),
        *_trend_columns(
            direction,
            ALERT_FULL_STRENGTH_PERCENT,
            finite_or("confidence", ALERT_TREND_CONFIDENCE),
        ),
    )


def union_trends(snapshots: DataFrame, alerts: DataFrame) -> DataFrame:
    """Union the trend predictions from market snapshots and alerts."""
    snapshot_trends = build_snapshot_trends(snapshots_to_quotes(snapshots))
    return snapshot_trends.unionByName(
        build_alert_trends(alerts), allowMissingColumns=True
    )


def decode_quotes(messages: DataFrame, topics: Topics = DEFAULT_TOPICS) -> DataFrame:
    """Decode tick and market data messages into the quote schema.

    Errors are checked in order of severity, so a downstream table can ignore the trailing ones.
    """
    common_paths = keys("symbol", "timestamp", "source")
    tick_paths = keys("price", "volume", "high", "low", "price_change")
    market_data_paths = keys(
        "market_cap",
        price="current_price",
        volume="volume_24h",
        price_change="price_change_24h",
    )
    layouts = {
        topics.prices: common_paths | tick_paths,
        topics.market_data: common_paths | market_data_paths,
    }
    symbol = PayloadField("symbol")
    price = PayloadField("price")
    timestamp = PayloadField("timestamp")
    numeric_fields = [
        PayloadField(name)
        for name in ("volume", "high", "low", "price_change", "market_cap")
    ]
    is_snapshot = F.col("topic") == topics.market_data
    # For market data, a timestamp of 0 is used as is rather than treated as unset.
    parsed_time = F.when(
        is_snapshot | ~is_unset(timestamp), parse_epoch_timestamp(timestamp)
    )
    columns = {
        "origin": F.when(is_snapshot, SNAPSHOT).otherwise(TICK),
        "origin_id": F.col("message_id"),
        "symbol": F.when(is_snapshot, F.upper(symbol.text)).otherwise(symbol.text),
        "event_time": F.coalesce(parsed_time, "arrived_at"),
        "source": PayloadField("source").text_or(default_source(topics)),
        **{field.name: field.number for field in (price, *numeric_fields)},
    }
    error_conditions = {
        "no_symbol": symbol.is_blank,
        "bad_price": price.number.isNull(),
        "bad_time": is_snapshot & ~timestamp.is_bare_number,
        **{f"bad_{field.name}": field.is_unsound for field in numeric_fields},
    }
    parsed = with_fields_by_layout(with_parsed_json(messages), "topic", layouts)
    return with_first_error(parsed, columns, error_conditions)


def decode_indicator_history(messages: DataFrame) -> DataFrame:
    """Decode indicator messages into the history schema. Value ranges are not validated."""
    symbol = PayloadField("symbol")
    numeric_fields = [PayloadField(name) for name in INDICATOR_HISTORY_NAMES]
    columns = {
        "symbol": symbol.text,
        "event_time": resolve_event_time(
            PayloadField("processed_at"), PayloadField("timestamp")
        ),
        **{field.name: field.number for field in numeric_fields},
    }
    error_conditions = {
        "no_symbol": symbol.is_blank,
        **{f"bad_{field.name}": field.is_garbled for field in numeric_fields},
    }
    paths = keys("symbol", "processed_at", "timestamp", **INDICATOR_HISTORY_NAMES)
    return with_first_error(
        with_fields(with_parsed_json(messages), paths), columns, error_conditions
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Decode alert messages into the alert inbox schema, with the raw payload as ``metadata``."""
    symbol = PayloadField("symbol")
    confidence = PayloadField("confidence")
    change = PayloadField("price_change")
    columns = {
        "alert_id": F.col("message_id"),
        "symbol": symbol.text,
        "alert_type": PayloadField("alert_type").text,
        "confidence": confidence.number,
        "price_change": change.number,
        "event_time": resolve_event_time(PayloadField("timestamp")),
        "metadata": F.col("payload"),
    }
    error_conditions = {
        "no_symbol": symbol.is_blank,
        "bad_confidence": confidence.is_unsound,
        "bad_price_change": change.is_unsound,
    }
    paths = keys("symbol", "alert_type", "confidence", "price_change", "timestamp")
    return with_first_error(
        with_fields(with_parsed_json(messages), paths), columns, error_conditions
    )


def raw_prices_of(decoded_quotes: DataFrame) -> DataFrame:
    """Build raw price history from :func:`decode_quotes`, ignoring errors in unused fields."""
    ignored_errors = ["bad_high", "bad_low", "bad_price_change", "bad_market_cap"]
    return accepted(decoded_quotes, ignored_errors).withColumn(
        "volume", finite_or("volume", 0.0)
    )


def quote_analytics_of(decoded_quotes: DataFrame) -> DataFrame:
    """Build analytics rows from the output of :func:`decode_quotes`."""
    return build_quote_analytics(accepted(decoded_quotes, despite=["bad_market_cap"]))


def snapshot_trends_of(decoded_quotes: DataFrame) -> DataFrame:
    """Build trend rows from the output of :func:`decode_quotes`."""
    return build_snapshot_trends(accepted(decoded_quotes))


def alert_trends_of(decoded_alerts: DataFrame) -> DataFrame:
    """Build trend rows from the output of :func:`decode_alerts`."""
    return build_alert_trends(accepted(decoded_alerts))


def anomaly_history_of(decoded_alerts: DataFrame) -> DataFrame:
    """Build anomaly history rows from the output of :func:`decode_alerts`."""
    return accepted(decoded_alerts, despite=["bad_price_change"]).select(
        "message_id",
        "symbol",
        alert_type_or_unknown("alert_type").alias("anomaly_type"),
        alert_severity("alert_type").alias("severity"),
        alert_description("alert_type", "symbol").alias("description"),
        finite_or("confidence", ANOMALY_CONFIDENCE).alias("confidence_score"),
        "event_time",
        "metadata",
    )


def _trend_columns(
    direction: Column, full_strength_pct: float, confidence: Column
) -> list[Column]:
    strength = F.least(
        F.abs(finite_or("price_change", 0.0)) / full_strength_pct, F.lit(1.0)
    )
    return [
        F.col("symbol"),
        direction.alias("trend_direction"),
        strength.alias("strength"),
        confidence.alias("confidence"),
        F.lit(TREND_HOURS).alias("duration_hours"),
        F.col("event_time").alias("start_time"),
        add_seconds("event_time", TREND_HOURS * HOUR).alias("end_time"),
    ]
