"""Approximate tick statistics computed from bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.symbols import has_symbol
from quotemill.functions.times import millis_between, utc_date
from quotemill.operators.alerts import MOVEMENT_THRESHOLD, SPIKE_THRESHOLD
from quotemill.operators.quotes import (
    PRICE_KEY,
    extract_change_magnitudes,
    filter_usable_ticks,
)

# A sketch keeps the 2**14 smallest hashes: exact up to that count, about 0.8% standard error above.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1000
HOT_SYMBOL_SHARE = 0.02

_SKETCH_COLUMNS = {"symbols": "symbol_sketch", "price_keys": "price_key_sketch"}


def build_daily_sketches(ticks: DataFrame) -> DataFrame:
    """Count usable ticks per day and build sketches of their symbols and price keys.

    Theta sketches are used because their estimates are unaffected by row order and duplicates.
    """
    return (
        filter_usable_ticks(ticks)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("tick_count"),
            F.theta_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias(
                "symbol_sketch"
            ),
            F.theta_sketch_agg(F.xxhash64(*PRICE_KEY), SKETCH_BITS).alias(
                "price_key_sketch"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame, *keys: Column) -> DataFrame:
    """Estimate distinct counts from :func:`build_daily_sketches` rows, by ``keys`` or overall."""
    return sketches.groupBy(*keys).agg(
        F.zeroifnull(F.sum("tick_count")).alias("tick_count"),
        *[
            F.theta_sketch_estimate(F.theta_union_agg(sketch, SKETCH_BITS)).alias(name)
            for name, sketch in _SKETCH_COLUMNS.items()
        ],
    )


def estimate_delivery_latency(ticks: DataFrame) -> DataFrame:
    """Estimate p50, p95, p99 and maximum latency in milliseconds per source and arrival date."""
    latency_ms = millis_between("event_time", "arrived_at")
    return ticks.groupBy("source", utc_date("arrived_at").alias("arrival_date")).agg(
        F.count("*").alias("tick_count"),
        *_approx_quantiles(latency_ms, p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
        F.max(latency_ms).alias("max_ms"),
    )


def estimate_change_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate quantiles of non-zero change magnitudes and count threshold breaches per symbol."""
    magnitude = F.col("size")
    return (
        extract_change_magnitudes(ticks)
        .filter(magnitude > 0)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(magnitude > MOVEMENT_THRESHOLD).alias("above_movement"),
            F.count_if(magnitude > SPIKE_THRESHOLD).alias("above_spike"),
            *_approx_quantiles(magnitude, p50=0.5, p90=0.9, p99=0.99),
        )
    )


def find_hot_symbols(
    ticks: DataFrame, min_share: float = HOT_SYMBOL_SHARE
) -> DataFrame:
    """Find symbols that account for at least ``min_share`` of their broker partition's ticks.

    Per-symbol counts are partially aggregated before the shuffle. Symbol cardinality is low, so
    this is cheaper than a frequency sketch, and the counts are exact.
    """
    partition_ticks = F.sum("estimated_ticks").over(Window.partitionBy("partition_no"))
    return (
        ticks.filter(has_symbol())
        .groupBy("partition_no", "symbol")
        .agg(F.count("*").alias("estimated_ticks"))
        .withColumn("partition_ticks", partition_ticks)
        .filter(F.col("estimated_ticks") / F.col("partition_ticks") >= min_share)
    )


def _approx_quantiles(value: Column, **probabilities: float) -> list[Column]:
    """Return one column per named quantile, all computed from a single sketch."""
    quantiles = F.percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[i].alias(name) for i, name in enumerate(probabilities)]
