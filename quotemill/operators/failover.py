"""Feed failover analysis: source selection, delivery gaps and price spreads between sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import percent_change
from quotemill.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_index,
    floor_time,
    micros_between,
    millis_between,
)
from quotemill.operators.quotes import TICK_ORDER, filter_usable_ticks
from quotemill.operators.ranking import last_per_group
from quotemill.operators.skew import with_group_aggregate

RECEIVE_TIMEOUT_SECONDS = 30


def select_best_source_ticks(
    ticks: DataFrame, sources: DataFrame, bucket_seconds: int = MINUTE
) -> DataFrame:
    """Keep the usable ticks from the best enabled source with data for each symbol and bucket."""
    columns = ["tick_id", "symbol", "event_time", "price", "source", "priority"]
    candidates = _get_candidate_ticks(ticks, sources, bucket_seconds).select(
        *columns, "bucket"
    )
    with_best = with_group_aggregate(
        candidates, "best", _best_source(), ["bucket", "symbol"]
    )
    return with_best.filter("source = best.source").select(*columns)


def select_active_sources(
    ticks: DataFrame, sources: DataFrame, bucket_seconds: int = MINUTE
) -> DataFrame:
    """Return the best enabled source with data, and its priority, per symbol and ``bucket``."""
    return (
        _get_candidate_ticks(ticks, sources, bucket_seconds)
        .groupBy("bucket", "symbol")
        .agg(_best_source().alias("best"))
        .select("symbol", "bucket", "best.*")
    )


def find_failover_episodes(ticks: DataFrame, sources: DataFrame) -> DataFrame:
    """Group each symbol's minutes into episodes with the same active source.

    Minutes without ticks do not end an episode. The window functions process one row per symbol
    and minute, regardless of the number of ticks.
    """
    by_minute = Window.partitionBy("symbol").orderBy("bucket")
    source_changed = ~F.col("source").eqNullSafe(F.col("previous_source"))
    return (
        select_active_sources(ticks, sources)
        .withColumn("previous_source", F.lag("source").over(by_minute))
        .withColumn("episode", F.count_if(source_changed).over(by_minute))
        .groupBy("symbol", "episode", "source")
        .agg(
            F.min("bucket").alias("first_minute"),
            F.max("bucket").alias("last_minute"),
            F.min_by("previous_source", "bucket").alias("previous_source"),
            F.count("*").alias("minutes"),
        )
        .select(
            "symbol",
            "first_minute",
            "last_minute",
            "source",
            "previous_source",
            "minutes",
        )
    )


def find_delivery_gaps(
    ticks: DataFrame, timeout_seconds: int = RECEIVE_TIMEOUT_SECONDS
) -> DataFrame:
    """Find intervals longer than the timeout in which a source delivered no ticks.

    Such a gap cannot fit inside a timeout-sized bucket, so each bucket is first reduced to its
    earliest and latest arrival.
    """
    buckets = ticks.groupBy("source", bucket_index("arrived_at", timeout_seconds)).agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("silent_from"),
    )
    next_arrival = F.lead("first_arrival").over(
        Window.partitionBy("source").orderBy("silent_from")
    )
    end_of_data = ticks.select(F.max("arrived_at")).scalar()
    return (
        buckets.withColumn("next_arrival", next_arrival)
        .withColumn("silent_until", F.coalesce("next_arrival", end_of_data))
        .filter(
            micros_between("silent_from", "silent_until")
            > timeout_seconds * MICROS_PER_SECOND
        )
        .select(
            "source",
            "silent_from",
            "silent_until",
            millis_between("silent_from", "silent_until").alias("gap_ms"),
            F.isnull("next_arrival").alias("ongoing"),
        )
    )


def compute_source_spreads(ticks: DataFrame) -> DataFrame:
    """Compute the spread of last prices for each symbol and minute with multiple sources."""
    minute_start = floor_time("event_time", MINUTE).alias("minute_start")
    prices = filter_usable_ticks(ticks).select(
        "symbol", minute_start, "source", *TICK_ORDER, "price"
    )
    return (
        last_per_group(prices, ["minute_start", "symbol", "source"], TICK_ORDER)
        .groupBy("symbol", "minute_start")
        .agg(
            F.count("*").cast("int").alias("sources"),
            F.min_by("source", F.struct("price", "source")).alias("low_source"),
            F.min("price").alias("low_price"),
            F.min_by("source", F.struct(-F.col("price"), "source")).alias(
                "high_source"
            ),
            F.max("price").alias("high_price"),
        )
        .filter("sources > 1")
        .withColumn("spread_pct", percent_change("low_price", "high_price"))
    )


def _get_candidate_ticks(
    ticks: DataFrame, sources: DataFrame, bucket_seconds: int
) -> DataFrame:
    """Return usable ticks from enabled sources, with their source priority and time bucket.

    The join has no hint: Spark broadcasts ``sources`` when it is under the broadcast threshold.
    """
    enabled_sources = sources.filter("enabled").select("source", "priority")
    bucket = floor_time("event_time", bucket_seconds)
    return (
        filter_usable_ticks(ticks)
        .join(enabled_sources, "source")
        .withColumn("bucket", bucket)
    )


def _best_source() -> Column:
    """Select the source with the lowest priority number, breaking ties by name."""
    return F.min(F.struct("priority", "source"))
