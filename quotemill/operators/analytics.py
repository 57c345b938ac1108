"""Queries over the analytics history.

Each query takes a DataFrame with the schema of a history table and covers all symbols at once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite_or_null, finite_or, percent_change
from quotemill.functions.symbols import has_symbol
from quotemill.functions.times import DAY, MINUTE, TimestampLike
from quotemill.operators.candles import validate_periods
from quotemill.operators.history_rows import INDICATOR_HISTORY_NAMES
from quotemill.operators.moments import population_stddev
from quotemill.operators.quotes import filter_last_hours
from quotemill.operators.ranking import last_per_group, top_overall, top_per_group
from quotemill.operators.serving import DEFAULT_HOURS, HISTORY_LIMIT, PAGE_SIZE

UPDATE_ORDER = ("last_update", "origin_id")
TREND_ORDER = ("confidence", "start_time", "origin", "origin_id")


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest price, volume and quote time for each symbol."""
    updates = quotes.select(
        "symbol",
        F.col("price").alias("current_price"),
        finite_or("volume", 0.0).alias("current_volume"),
        F.col("event_time").alias("last_update"),
        "origin_id",
    )
    return last_per_group(updates, ["symbol"], UPDATE_ORDER)


def build_candle_report(
    candles: DataFrame,
    as_of: TimestampLike,
    period_minutes: int = 60,
    hours: int = DEFAULT_HOURS,
    limit: int = HISTORY_LIMIT,
) -> DataFrame:
    """Return each symbol's latest candles starting in the last ``hours``, with price changes."""
    validate_periods([period_minutes])
    period_candles = candles.filter(F.col("period_minutes") == period_minutes)
    recent = filter_last_hours(period_candles, as_of, hours, "period_start")
    return top_per_group(
        recent, ["symbol"], ["period_start"], limit, "list_rank"
    ).select(
        "symbol",
        "period_start",
        "list_rank",
        "period_minutes",
        "open_price",
        "close_price",
        "high_price",
        "low_price",
        "avg_price",
        F.col("volume").alias("total_volume"),
        (F.col("close_price") - F.col("open_price")).alias("price_change"),
        percent_change("open_price", "close_price").alias("price_change_pct"),
    )


def get_top_trends(
    trends: DataFrame,
    as_of: TimestampLike,
    hours: int = DEFAULT_HOURS,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return each symbol's top recent trends by confidence.

    ``market_rank`` is null unless the trend is also in the top ``limit`` across all symbols.
    """
    recent = filter_last_hours(trends, as_of, hours, "start_time")
    per_symbol = top_per_group(recent, ["symbol"], TREND_ORDER, limit, "symbol_rank")
    market_top = top_overall(
        recent.select(*TREND_ORDER), TREND_ORDER, limit, "market_rank"
    )
    market_ranks = market_top.select("origin", "origin_id", "market_rank")
    return per_symbol.join(market_ranks, ["origin", "origin_id"], "left").select(
        "origin",
        "origin_id",
        "symbol",
        "symbol_rank",
        "market_rank",
        "trend_direction",
        "strength",
        "confidence",
        "start_time",
    )


def get_volatility_points(
    quote_rows: DataFrame,
    candles: DataFrame,
    as_of: TimestampLike,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Union the recent ``volatility`` values from per-quote analytics rows and candles.

    The units differ: quote values are percent changes, while candle values are standard deviations
    in price units. ``period_minutes`` distinguishes them: it is 1 for quotes.
    """
    columns = ("symbol", "period_minutes", "volatility")
    quote_points = filter_last_hours(quote_rows, as_of, hours).select(*columns)
    return quote_points.union(
        filter_last_hours(candles, as_of, hours, "period_start").select(*columns)
    )


def summarise_volatility(points: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean, max, min, standard deviation and count of ``volatility`` by ``keys``."""
    return points.groupBy(*keys).agg(
        F.avg("volatility").alias("avg_volatility"),
        F.max("volatility").alias("max_volatility"),
        F.min("volatility").alias("min_volatility"),
        population_stddev("volatility").alias("volatility_stddev"),
        F.count("*").alias("data_points"),
    )


def to_indicator_history(inbox: DataFrame) -> DataFrame:
    """Map the indicator inbox to the indicator history schema, preserving zero values."""
    readings = inbox.filter(has_symbol()).withColumn(
        "macd_signal", F.lit(None).cast("double")
    )
    return readings.select(
        F.col("reading_id").alias("message_id"),
        "symbol",
        F.col("processed_at").alias("event_time"),
        *[
            finite_or_null(source).alias(target)
            for target, source in INDICATOR_HISTORY_NAMES.items()
        ],
    )


def get_recent_indicators(
    history: DataFrame,
    as_of: TimestampLike,
    hours: int = DEFAULT_HOURS,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return each symbol's latest ``limit`` indicator history rows within the last ``hours``."""
    recent = filter_last_hours(history, as_of, hours)
    ranked = top_per_group(
        recent, ["symbol"], ["event_time", "message_id"], limit, "list_rank"
    )
    return ranked.select(
        "symbol",
        "list_rank",
        F.col("event_time").alias("processed_at"),
        *INDICATOR_HISTORY_NAMES,
    )


def build_market_overview(candles: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Summarise the daily candles starting in the last 24 hours in a single row.

    All metrics are zero if there are no such candles.
    """
    daily_candles = candles.filter(F.col("period_minutes") == DAY // MINUTE)
    mean_low = F.avg("low_price")
    daily_range = 100 * F.avg(F.col("high_price") - F.col("low_price")) / mean_low
    return filter_last_hours(daily_candles, as_of, DEFAULT_HOURS, "period_start").agg(
        F.count_distinct("symbol").alias("total_symbols"),
        F.when(mean_low > 0, daily_range).otherwise(0.0).alias("avg_daily_range"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume_24h"),
    )
