"""Compute the rolling 24-hour change, high and low for each tick.

A sliding window frame would buffer a day of a symbol's ticks in one task and rescan it per tick.
Instead, each window is split into a suffix of one calendar day and a prefix of the next (van Herk,
1992). Its extrema come from a forward scan of the tick's day and a backward scan of the day before.

Both scans use one timeline that holds each tick and a copy shifted one day later (``is_echo``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.columns import first_matching_label, union_by_name
from quotemill.functions.labels import PRICE_MOVEMENT, VOLATILITY_SPIKE
from quotemill.functions.numbers import percent_change, nonzero_or_null
from quotemill.functions.times import DAY, bucket_index, add_seconds
from quotemill.operators.alerts import MOVEMENT_THRESHOLD, SPIKE_THRESHOLD
from quotemill.operators.quotes import TICK_ORDER, filter_usable_ticks
from quotemill.operators.scans import as_of_join_columns, compute_block_maxima
from quotemill.operators.skew import with_blocks
from quotemill.session import materialise_to_parquet

CHANGE_DECIMALS = 4


def compute_rolling_24h_stats(ticks: DataFrame) -> DataFrame:
    """Return each usable tick with its 24-hour high, low and change. Window bounds are inclusive.

    ``base_price`` is the last price at or before the window start. For ticks whose feed reported
    no price change, ``missed_alert`` is the alert that the computed change would have triggered.
    """
    event_micros = F.unix_micros("event_time")
    day = bucket_index("event_time", DAY)
    is_shifted = F.col("is_echo")
    timeline = _with_shifted_copies(filter_usable_ticks(ticks))
    base_tick = F.when(is_shifted, F.struct(*TICK_ORDER, "price"))
    forward_inputs = _running_extrema_inputs("today", day, ~is_shifted) | {
        "base": base_tick
    }
    backward_inputs = _running_extrema_inputs("earlier", -day, is_shifted)
    maxima = materialise_to_parquet(
        compute_block_maxima(
            timeline, forward_inputs | backward_inputs, key="symbol", time=event_micros
        )
    )

    forward_scan = as_of_join_columns(
        timeline,
        maxima.drop(*backward_inputs),
        key="symbol",
        probe_time=event_micros,
        fact_time="time",
        own=forward_inputs,
    ).select(
        *timeline.columns,
        F.col("today_high.value").alias("today_high"),
        F.col("today_low.value").alias("today_low"),
        F.col("base.price").alias("base_price"),
    )
    combined_scans = as_of_join_columns(
        forward_scan,
        maxima.drop(*forward_inputs).withColumn("time", -F.col("time")),
        key="symbol",
        probe_time=-event_micros,
        fact_time="time",
        own=backward_inputs,
    ).filter(~is_shifted)

    def combine_extrema(kind: str) -> Column:
        prior_extremum = F.col(f"earlier_{kind}")
        return F.greatest(
            f"today_{kind}", F.when(prior_extremum.day == -day, prior_extremum.value)
        )

    change = percent_change("base_price", "price")
    abs_change = F.when(F.col("unreported"), F.round(F.abs(change), CHANGE_DECIMALS))
    alert_conditions = {
        VOLATILITY_SPIKE: abs_change > SPIKE_THRESHOLD,
        PRICE_MOVEMENT: abs_change > MOVEMENT_THRESHOLD,
    }
    return combined_scans.select(
        *("tick_id", "symbol", "source", "event_time", "price"),
        combine_extrema("high").alias("high_24h"),
        (-combine_extrema("low")).alias("low_24h"),
        "base_price",
        change.alias("change_24h"),
        first_matching_label(alert_conditions).alias("missed_alert"),
    )


def _with_shifted_copies(ticks: DataFrame) -> DataFrame:
    """Add a copy of each tick one day later and assign blocks. A hash splits skewed timestamps."""
    is_shifted = F.col("is_echo")
    event_time = F.when(is_shifted, add_seconds("event_time", DAY)).otherwise(
        F.col("event_time")
    )
    timeline = ticks.withColumn("is_echo", F.explode(F.lit([False, True]))).select(
        *("tick_id", "symbol", "price", "is_echo"),
        event_time.alias("event_time"),
        F.when(~is_shifted, F.col("source")).alias("source"),
        nonzero_or_null("price_change").isNull().alias("unreported"),
        F.hash("tick_id", "symbol", "price").alias("turn"),
    )
    timeline = with_blocks(timeline, ["event_time", "turn"]).drop("turn")
    # Read the originals and the copies separately so that no task sorts twice its input size.
    return union_by_name([timeline.filter(~is_shifted), timeline.filter(is_shifted)])


def _running_extrema_inputs(
    prefix: str, day: Column, condition: Column
) -> dict[str, Column]:
    """Build high/low structs for matching rows, whose running max resets when ``day`` increases."""
    return {
        f"{prefix}_{kind}": F.when(
            condition, F.struct(day.alias("day"), value.alias("value"))
        )
        for kind, value in (("high", F.col("price")), ("low", -F.col("price")))
    }
