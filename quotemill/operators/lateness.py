"""Measure tick lateness and the number of late ticks that the streaming windows would drop."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import (
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    millis_between,
)
from quotemill.operators.scans import with_running_aggregate
from quotemill.settings import (
    INDICATOR_WINDOW_SECONDS,
    LIVE_WATERMARK_DELAY_MS,
    VOLUME_WINDOW_SECONDS,
)

CANDIDATE_DELAYS_MS = (500, 2_000, 10_000, 60_000, 3_600_000)


def with_prior_max_event_time(ticks: DataFrame, key: str) -> DataFrame:
    """Add ``newest_before``, the maximum event time of earlier arrivals with the same key."""
    return with_running_aggregate(
        ticks,
        "newest_before",
        F.max,
        F.col("event_time"),
        keys=[key],
        order=["tick_id"],
        inclusive=False,
    )


def is_window_closed(time_col: str, window_seconds: int, delay_ms: int) -> Column:
    """Check if ``time_col`` is at least ``delay_ms`` past the tick's window end. False if null."""
    elapsed_micros = micros_between(floor_time("event_time", window_seconds), time_col)
    return F.coalesce(
        elapsed_micros >= window_seconds * MICROS_PER_SECOND + delay_ms * 1000,
        F.lit(False),
    )


def filter_late_ticks(
    ticks: DataFrame, allowed_lateness_ms: int = LIVE_WATERMARK_DELAY_MS
) -> DataFrame:
    """Return ticks more than ``allowed_lateness_ms`` behind an earlier tick in their partition."""
    arrivals = ticks.select("tick_id", "partition_no", "symbol", "event_time")
    return (
        with_prior_max_event_time(arrivals, "partition_no")
        .filter(
            micros_between("event_time", "newest_before") > allowed_lateness_ms * 1000
        )
        .withColumn("behind_ms", millis_between("event_time", "newest_before"))
    )


def count_dropped_ticks_by_delay(
    ticks: DataFrame,
    window_seconds: Sequence[int] = (INDICATOR_WINDOW_SECONDS, VOLUME_WINDOW_SECONDS),
    delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS,
) -> DataFrame:
    """Count ticks arriving after their window closed, by source, window size and watermark delay."""
    drop_counts = [
        F.struct(
            F.lit(seconds).alias("window_seconds"),
            F.lit(delay).alias("delay_ms"),
            F.count("*").alias("tick_count"),
            F.count_if(is_window_closed("newest_before", seconds, delay)).alias(
                "lost_ticks"
            ),
        )
        for seconds, delay in product(window_seconds, delays_ms)
    ]
    arrivals = ticks.select("tick_id", "partition_no", "source", "event_time")
    return (
        with_prior_max_event_time(arrivals, "partition_no")
        .groupBy("source")
        .agg(F.array(*drop_counts).alias("losses"))
        .select("source", F.inline("losses"))
        .withColumn("lost_share", F.col("lost_ticks") / F.col("tick_count"))
    )
