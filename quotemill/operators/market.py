"""Market-wide aggregates and accuracy checks for polled market data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_finite, is_positive, percent_change
from quotemill.functions.symbols import has_symbol, to_trading_pair
from quotemill.functions.times import (
    HOUR,
    MINUTE,
    bucket_index,
    floor_time,
    add_seconds,
    utc_date,
)
from quotemill.operators.history_rows import (
    TREND_HOURS,
    snapshot_trend_direction,
    snapshots_to_quotes,
)
from quotemill.operators.quotes import TICK_ORDER, filter_usable_ticks
from quotemill.operators.ranking import last_per_group
from quotemill.operators.scans import as_of_join, with_global_running_total
from quotemill.operators.serving import DEFAULT_HOURS

TOP_COINS = 10
MATCH_TOLERANCE_SECONDS = 5 * MINUTE

_SNAPSHOT_ORDER = ("event_time", "snapshot_id")


def build_summary_history(prices: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Compute the market summary counts as of the end of each hour that has prices."""
    hour = bucket_index("event_time", HOUR).alias("hour")
    is_first_hour = F.col("hour") == F.min("hour").over(Window.partitionBy("symbol"))
    hourly_counts = (
        prices.select("symbol", hour)
        .distinct()
        .withColumn("debut", is_first_hour)
        .groupBy("hour")
        .agg(
            F.count("*").alias("active_symbols"),
            F.count_if("debut").alias("new_symbols"),
        )
        .withColumn("hour_start", F.timestamp_seconds(F.col("hour") * HOUR))
    )
    totals = with_global_running_total(
        hourly_counts, "total_symbols", F.col("new_symbols"), "hour"
    )
    window_end_hours = F.sequence("hour", F.col("hour") + (DEFAULT_HOURS - 1))
    trailing_anomalies = (
        anomalies.groupBy(hour)
        .count()
        .select(F.explode(window_end_hours).alias("hour"), "count")
        .groupBy("hour")
        .agg(F.sum("count").alias("anomalies"))
    )
    return totals.join(trailing_anomalies, "hour", "left").select(
        "hour_start",
        "total_symbols",
        "active_symbols",
        "new_symbols",
        F.zeroifnull("anomalies").alias("anomalies_24h"),
    )


def compute_market_breadth(snapshots: DataFrame) -> DataFrame:
    """Compute hourly up, down and flat counts and the median of the coins' latest 24h changes."""
    change = F.col("price_change_24h")
    changes = snapshots.filter(has_symbol() & is_finite(change)).select(
        floor_time("event_time", HOUR).alias("hour_start"),
        F.upper("symbol").alias("symbol"),
        *_SNAPSHOT_ORDER,
        change,
    )
    return (
        last_per_group(changes, ["hour_start", "symbol"], _SNAPSHOT_ORDER)
        .groupBy("hour_start")
        .agg(
            F.count_if(change > 0).alias("up_symbols"),
            F.count_if(change < 0).alias("down_symbols"),
            F.count_if(change == 0).alias("flat_symbols"),
            F.median(change).alias("median_change"),
        )
    )


def rank_coins_by_market_cap(snapshots: DataFrame, limit: int = TOP_COINS) -> DataFrame:
    """Return each day's top coins by closing market cap, with market share and prior-day rank."""
    market_caps = snapshots.filter(has_symbol() & is_positive("market_cap")).select(
        utc_date("event_time").alias("event_date"),
        F.upper("symbol").alias("symbol"),
        *_SNAPSHOT_ORDER,
        "market_cap",
    )
    day_window = Window.partitionBy("event_date")
    symbol_window = Window.partitionBy("symbol").orderBy(F.unix_date("event_date"))
    return (
        last_per_group(market_caps, ["event_date", "symbol"], _SNAPSHOT_ORDER)
        .select(
            "event_date",
            F.row_number()
            .over(day_window.orderBy(F.desc("market_cap"), "symbol"))
            .alias("cap_rank"),
            "symbol",
            "market_cap",
            (F.col("market_cap") / F.sum("market_cap").over(day_window)).alias(
                "cap_share"
            ),
        )
        .withColumn(
            "previous_rank", F.max("cap_rank").over(symbol_window.rangeBetween(-1, -1))
        )
        .filter(F.col("cap_rank") <= limit)
    )


def compute_trend_hit_rates(snapshots: DataFrame) -> DataFrame:
    """Compute the hit rate of one-hour trend predictions per coin and direction."""
    quotes = snapshots_to_quotes(snapshots).filter("price > 0")
    direction = snapshot_trend_direction().alias("trend_direction")
    outcomes = as_of_join(
        quotes.select("symbol", "event_time", "origin_id", "price", direction),
        quotes,
        "end",
        F.struct("event_time", "origin_id", "price"),
        key="symbol",
        probe_time=add_seconds("event_time", TREND_HOURS * HOUR),
        fact_time=F.col("event_time"),
    )
    has_outcome = F.col("end.event_time") > F.col("event_time")
    price_delta = F.col("end.price") - F.col("price")
    is_hit = F.when(F.col("trend_direction") == "up", price_delta > 0).otherwise(
        price_delta < 0
    )
    return (
        outcomes.groupBy("symbol", "trend_direction")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(has_outcome).alias("judged"),
            F.count_if(has_outcome & is_hit).alias("hits"),
        )
        .withColumn("hit_rate", F.try_divide("hits", "judged"))
    )


def extract_polled_prices(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with a positive price, mapping ``symbol`` to its trading pair."""
    return snapshots.filter(has_symbol() & is_positive("current_price")).select(
        "snapshot_id",
        to_trading_pair("symbol").alias("symbol"),
        "event_time",
        "current_price",
    )


def compute_tick_deviations(
    polled_prices: DataFrame,
    ticks: DataFrame,
    tolerance_seconds: int = MATCH_TOLERANCE_SECONDS,
) -> DataFrame:
    """Compare each :func:`extract_polled_prices` row to its as-of tick, if within the tolerance."""
    matched = as_of_join(
        polled_prices,
        filter_usable_ticks(ticks),
        "tick",
        F.struct(*TICK_ORDER, "price"),
        key="symbol",
        probe_time=F.col("event_time"),
        fact_time=F.col("event_time"),
    )
    within_tolerance = F.col("tick.event_time") >= add_seconds(
        "event_time", -tolerance_seconds
    )
    return matched.withColumn("tick", F.when(within_tolerance, F.col("tick"))).select(
        *polled_prices.columns,
        F.col("tick.event_time").alias("tick_time"),
        "tick.tick_id",
        F.col("tick.price").alias("tick_price"),
        percent_change("tick.price", "current_price").alias("deviation_pct"),
    )
