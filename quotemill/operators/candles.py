"""Candles and windowed price aggregates.

Each candle stores its quote count and its ``opening`` and ``closing`` quotes, so candles can be
merged exactly: late quotes update a stored candle, and short periods roll up into longer ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite_or, is_positive, percent_change
from quotemill.functions.times import (
    HOUR,
    MINUTE,
    TimestampLike,
    bucket_index,
    floor_time,
    add_seconds,
)
from quotemill.operators.history_rows import SNAPSHOT
from quotemill.operators.moments import population_stddev, compute_pooled_moments
from quotemill.operators.quotes import (
    TICK_ORDER,
    deduplicate_by_price_key,
    filter_usable_ticks,
)

# Periods in minutes: those that callers can request, and those stored and kept up to date.
ALLOWED_PERIODS = (1, 5, 15, 30, 60, 240, 1440)
STORED_PERIODS = (5, 60, 1440)

CANDLE_KEY = ("symbol", "period_minutes", "period_start")
CANDLE_VALUE_COLUMNS = (
    "open_price",
    "close_price",
    "high_price",
    "low_price",
    "avg_price",
    "volume",
    "volatility",
)


def validate_periods(periods: Sequence[int]) -> None:
    """Raise ``ValueError`` if ``periods`` is empty or contains an unsupported period."""
    if not periods or not set(periods) <= set(ALLOWED_PERIODS):
        raise ValueError(
            f"periods must be among {ALLOWED_PERIODS} minutes, not {tuple(periods)}"
        )


def candles(quotes: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Build candles for ``periods``. Only the shortest is aggregated directly from the quotes."""
    validate_periods(periods)
    shortest_period, *longer_periods = sorted(set(periods))
    return _add_longer_periods(
        aggregate_candles(quotes, shortest_period), longer_periods
    )


def aggregate_candles(
    quotes: DataFrame, minutes: int, *extra_keys: Column
) -> DataFrame:
    """Aggregate quotes into candles of one period, or into partial candles per ``extra_keys``.

    Ticks sort before snapshots on equal timestamps. ``volume`` sums the reported 24-hour volumes.
    """
    from_snapshot = (F.col("origin") == SNAPSHOT).alias("from_snapshot")
    quote = F.struct("event_time", from_snapshot, "origin_id", "price")
    period_start = floor_time("event_time", minutes * MINUTE).alias("period_start")
    aggregated = quotes.groupBy(period_start, "symbol", *extra_keys).agg(
        F.lit(minutes).alias("period_minutes"),
        F.min(quote).alias("opening"),
        F.max(quote).alias("closing"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.avg("price").alias("avg_price"),
        F.sum(finite_or("volume", 0.0)).alias("volume"),
        population_stddev("price").alias("volatility"),
        F.count("*").alias("quote_count"),
    )
    return _with_open_close_prices(aggregated)


def merge_candles(parts: DataFrame, *extra: Column) -> DataFrame:
    """Merge partial candles by key. Equivalent to aggregating all their quotes at once."""
    merged = compute_pooled_moments(
        parts,
        ("period_start", "symbol", "period_minutes"),
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.sum("volume").alias("volume"),
        *extra,
        count="quote_count",
        mean="avg_price",
        least="low_price",
        greatest="high_price",
        stddev="volatility",
    )
    return _with_open_close_prices(merged)


def roll_up_candles(base_candles: DataFrame, minutes: int) -> DataFrame:
    """Roll candles up exactly. The input must have a single period that divides ``minutes``."""
    return merge_candles(_explode_periods(base_candles, [minutes]))


def reaggregate_candles(base_candles: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Downsample stored candles that have only their published columns.

    Quote counts are unavailable, so ``avg_price`` is the unweighted mean of the input means.
    """
    validate_periods(periods)
    return (
        _explode_periods(
            base_candles.withColumn("fine_start", F.col("period_start")), periods
        )
        .groupBy(*CANDLE_KEY)
        .agg(
            F.min_by("open_price", "fine_start").alias("open_price"),
            F.max_by("close_price", "fine_start").alias("close_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.avg("avg_price").alias("avg_price"),
            F.sum("volume").alias("total_volume"),
            F.count("*").cast("int").alias("candles"),
        )
    )


def forward_fill_closes(
    ticks: DataFrame, as_of: TimestampLike, hours: int = 168
) -> DataFrame:
    """Forward-fill each symbol's hourly closes over the ``hours`` ending with the ``as_of`` hour.

    Each hour with quotes is exploded up to the next one, avoiding a cross join of symbols and
    hours. All earlier history is grouped into the hour before the range, whose close seeds the fill.
    """
    last_hour = bucket_index(F.lit(as_of), HOUR)
    first_hour = last_hour - (hours - 1)
    tick_hour = bucket_index("event_time", HOUR)
    quoted_hours = (
        filter_usable_ticks(ticks)
        .filter(tick_hour <= last_hour)
        .groupBy("symbol", F.greatest(tick_hour, first_hour - 1).alias("quoted_hour"))
        .agg(
            F.max(F.struct(*TICK_ORDER, "price")).alias("closing"),
            F.count("*").alias("ticks"),
        )
    )
    next_quoted = F.lead("quoted_hour").over(
        Window.partitionBy("symbol").orderBy("quoted_hour")
    )
    is_filled = F.col("hour") != F.col("quoted_hour")
    return (
        quoted_hours.withColumn("until", F.coalesce(next_quoted - 1, last_hour))
        .withColumn("hour", F.explode(F.sequence("quoted_hour", "until")))
        .filter(F.col("hour") >= first_hour)
        .select(
            "symbol",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            F.col("closing.price").alias("close_price"),
            F.col("closing.event_time").alias("quoted_at"),
            F.when(is_filled, 0).otherwise(F.col("ticks")).alias("tick_count"),
            is_filled.alias("carried"),
        )
    )


def price_aggregates(ticks: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Compute price statistics per symbol and window. Corrections replace the original ticks."""
    quote = F.struct(*TICK_ORDER, "price")
    window_start = floor_time("event_time", window_seconds)
    prices = filter_usable_ticks(ticks).select(
        "symbol", "source", *TICK_ORDER, "price", "volume"
    )
    return (
        deduplicate_by_price_key(prices)
        .groupBy(
            "symbol",
            window_start.alias("window_start"),
            add_seconds(window_start, window_seconds).alias("window_end"),
        )
        .agg(
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum(F.when(is_positive("volume"), F.col("volume"))).alias("total_volume"),
            percent_change(F.min(quote)["price"], F.max(quote)["price"]).alias(
                "price_change"
            ),
        )
    )


def _add_longer_periods(
    base_candles: DataFrame, longer_periods: Sequence[int]
) -> DataFrame:
    """Append rollups: the first from the base candles, the rest from that much smaller rollup."""
    result = base_candles
    for periods in filter(None, (longer_periods[:1], longer_periods[1:])):
        base_candles = merge_candles(_explode_periods(base_candles, periods))
        result = result.unionByName(base_candles)
    return result


def _explode_periods(base_candles: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Explode each candle into one row per period, keyed by the longer candle containing it."""
    period_keys = [
        F.struct(
            F.lit(minutes).alias("period_minutes"),
            floor_time("period_start", minutes * MINUTE).alias("period_start"),
        )
        for minutes in sorted(set(periods))
    ]
    other_columns = [
        name
        for name in base_candles.columns
        if name not in ("period_minutes", "period_start")
    ]
    return base_candles.select(*other_columns, F.inline(F.array(*period_keys)))


def _with_open_close_prices(parts: DataFrame) -> DataFrame:
    return parts.withColumns(
        {"open_price": F.col("opening.price"), "close_price": F.col("closing.price")}
    )
