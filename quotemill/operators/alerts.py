"""Alert detection rules and downstream aggregation and enrichment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.labels import (
    PRICE_MOVEMENT,
    VOLATILITY_SPIKE,
    VOLUME_SPIKE,
    alert_type_or_unknown,
    macd_state,
    rsi_state,
    alert_severity,
)
from quotemill.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive,
    nonzero_or_null,
)
from quotemill.functions.symbols import has_symbol
from quotemill.functions.times import (
    MICROS_PER_SECOND,
    bucket_index,
    floor_time,
    micros_between,
    millis_between,
)
from quotemill.operators.history_rows import build_alert_trends
from quotemill.operators.quotes import TICK_ORDER, filter_finite_price_ticks
from quotemill.operators.scans import as_of_join
from quotemill.settings import VOLUME_WINDOW_SECONDS

# Exclusive alert thresholds: two on the 24-hour percent change, one on the volume-to-mean ratio.
MOVEMENT_THRESHOLD = 1.5
SPIKE_THRESHOLD = 2.5
VOLUME_FACTOR = 1.2

EPISODE_GAP_SECONDS = 60


def detect_price_alerts(
    ticks: DataFrame,
    movement_threshold: float = MOVEMENT_THRESHOLD,
    spike_threshold: float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Return the alerts triggered by individual ticks. Supports batch and streaming input.

    ``price_change`` is signed for price movements and absolute for volatility spikes. Both keep
    the tick's original value in ``signed_change``.
    """
    abs_change = F.abs("price_change")
    is_movement = F.col("alert_type") == PRICE_MOVEMENT
    return (
        filter_finite_price_ticks(ticks)
        .filter(
            is_finite("price_change")
            & (abs_change > min(movement_threshold, spike_threshold))
        )
        .withColumn("alert_type", F.explode(F.lit([PRICE_MOVEMENT, VOLATILITY_SPIKE])))
        .filter(
            abs_change
            > F.when(is_movement, movement_threshold).otherwise(spike_threshold)
        )
        .withColumns(
            {
                "price_change": F.when(is_movement, F.col("price_change")).otherwise(
                    abs_change
                ),
                "signed_change": F.col("price_change"),
                "severity": F.when(is_movement, "medium"),
            }
        )
    )


def detect_volume_spikes(
    ticks: DataFrame,
    window: int | Column = VOLUME_WINDOW_SECONDS,
    factor: float = VOLUME_FACTOR,
) -> DataFrame:
    """Return the windows whose last positive volume exceeds ``factor`` times their mean.

    ``window`` is a duration in seconds, or a column identifying each tick's window. ``event_time``
    and ``tick_id`` come from the window's last tick, regardless of its volume.
    """
    has_positive_volume = is_positive("volume")
    bucket = floor_time("event_time", window) if isinstance(window, int) else window
    window_stats = ticks.groupBy(bucket.alias("bucket_start"), "symbol").agg(
        F.max(F.when(has_positive_volume, F.struct(*TICK_ORDER, "volume")))[
            "volume"
        ].alias("volume"),
        F.avg(F.when(has_positive_volume, F.col("volume"))).alias("mean_volume"),
        F.max(F.struct(*TICK_ORDER)).alias("last_tick"),
    )
    return window_stats.filter(F.col("volume") > factor * F.col("mean_volume")).select(
        "symbol",
        "bucket_start",
        F.lit(VOLUME_SPIKE).alias("alert_type"),
        "volume",
        "mean_volume",
        (F.col("volume") / F.col("mean_volume")).alias("volume_ratio"),
        "last_tick.*",
    )


def build_alert_feed(ticks: DataFrame) -> DataFrame:
    """Union all three alert types into one feed, using the same severity rules as the stores."""
    alerts = detect_price_alerts(ticks).unionByName(
        detect_volume_spikes(filter_finite_price_ticks(ticks)), allowMissingColumns=True
    )
    return alerts.select(
        "alert_type",
        "tick_id",
        "symbol",
        "event_time",
        "price_change",
        "volume_ratio",
        alert_severity("alert_type").alias("severity"),
    )


def derive_spike_trends(ticks: DataFrame) -> DataFrame:
    """Derive a one-hour bullish or bearish trend for each tick that triggers a volatility spike."""
    spikes = detect_price_alerts(ticks).filter(F.col("alert_type") == VOLATILITY_SPIKE)
    alert_columns = {
        "alert_id": F.col("tick_id"),
        "confidence": F.lit(None).cast("double"),
    }
    trends = build_alert_trends(spikes.withColumns(alert_columns))
    return trends.drop("origin").withColumnRenamed("origin_id", "tick_id")


def aggregate_alert_bursts(
    alerts: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Aggregate alerts to one row per symbol, alert type and time bucket of ``gap_seconds``.

    Alerts in one bucket always share an episode, so a burst of any size reduces to a few rows.
    """
    single_alert_bursts = alerts.filter(has_symbol()).select(
        "symbol",
        alert_type_or_unknown("alert_type").alias("alert_type"),
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        F.lit(1).alias("alerts"),
        F.abs(finite_or_null("price_change")).alias("peak_change"),
    )
    return merge_bursts(single_alert_bursts, gap_seconds)


def merge_bursts(
    bursts: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Merge bursts that fall in the same time bucket."""
    return _merge_spans(
        bursts.withColumn("span", bucket_index("first_time", gap_seconds))
    )


def episodes(bursts: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Sessionize bursts into episodes. A gap of ``gap_seconds`` or more starts a new episode."""
    time_window = Window.partitionBy("symbol", "alert_type").orderBy("first_time")
    gap_micros = micros_between(F.lag("last_time").over(time_window), "first_time")
    flagged_bursts = bursts.withColumn(
        "starts", gap_micros >= gap_seconds * MICROS_PER_SECOND
    )
    return _merge_spans(
        flagged_bursts.withColumn("span", F.count_if("starts").over(time_window))
    )


def with_latest_indicator_state(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Enrich each alert with its symbol's latest indicator state as of the alert's event time."""
    enriched_alerts = as_of_join(
        alerts.select("alert_id", "symbol", "alert_type", "event_time"),
        readings.filter(has_symbol() & F.col("rsi").between(0, 100)),
        "reading",
        F.struct("processed_at", "reading_id", "rsi", "macd"),
        key="symbol",
        probe_time=F.col("event_time"),
        fact_time=F.col("processed_at"),
    )
    return enriched_alerts.select(
        "alert_id",
        "symbol",
        "alert_type",
        "reading.reading_id",
        millis_between("reading.processed_at", "event_time").alias("age_ms"),
        "reading.rsi",
        rsi_state(nonzero_or_null("reading.rsi")).alias("rsi_state"),
        macd_state(nonzero_or_null("reading.macd")).alias("macd_state"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("symbol", "alert_type", "span")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("alerts").alias("alerts"),
            F.max("peak_change").alias("peak_change"),
        )
        .drop("span")
    )
