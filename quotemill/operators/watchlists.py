"""Batch processing of watchlist requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.symbols import (
    is_valid_symbol,
    split_symbols,
    parse_valid_symbols,
)
from quotemill.functions.times import DAY, HOUR, bucket_index
from quotemill.operators.analytics import summarise_volatility
from quotemill.operators.moments import compute_pooled_moments
from quotemill.operators.quotes import TICK_ORDER, filter_usable_ticks
from quotemill.operators.scans import as_of_join
from quotemill.operators.serving import DEFAULT_HOURS, PAGE_SIZE
from quotemill.operators.skew import salted_join
from quotemill.session import checkpoint_dataframe

# Default watchlist and maximum number of entries for a volatility request.
DEFAULT_WATCHLIST = "LUZEQUSDT,TEMOJUSDT"
MAX_VOLATILITY_SYMBOLS = 20


def audit_watchlists(requests: DataFrame) -> DataFrame:
    """Return each non-empty watchlist entry, normalised, with validity and duplicate flags."""
    entry_no = F.col("pos") + 1
    return (
        requests.select("request_id", split_symbols("symbols").alias("entries"))
        .select("*", F.posexplode_outer("entries").alias("pos", "symbol"))
        .filter("symbol != ''")
        .select(
            "request_id",
            entry_no.alias("entry_no"),
            "symbol",
            is_valid_symbol("symbol").alias("valid"),
            (F.array_position("entries", F.col("symbol")) < entry_no).alias("repeated"),
        )
    )


def count_symbol_requests(requests: DataFrame) -> DataFrame:
    """Return the request count and latest request time for each valid symbol."""
    return (
        requests.select(
            "requested_at", F.explode(parse_valid_symbols("symbols")).alias("symbol")
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("requests"),
            F.max("requested_at").alias("last_requested"),
        )
    )


def build_subscription_plan(requests: DataFrame, venue_symbols: DataFrame) -> DataFrame:
    """Map each requested symbol to its name at each venue and flag whether it is available."""
    venues = venue_symbols.select(F.collect_set("venue")).scalar()
    symbol_mapping = venue_symbols.groupBy("symbol", "venue").agg(
        F.min("venue_symbol").alias("venue_symbol")
    )
    return (
        count_symbol_requests(requests)
        .withColumn("venues", venues)
        .withColumn("venue", F.explode("venues"))
        .join(symbol_mapping, ["symbol", "venue"], "left")
        .withColumn("available", F.isnotnull("venue_symbol"))
        .select("symbol", "venue", "venue_symbol", "available", "requests")
    )


def find_unpriced_symbols(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return requested symbols with no price, noting whether the whole price table is empty."""
    has_prices = prices.select(F.lit(True)).limit(1).scalar()
    return (
        count_symbol_requests(requests)
        .join(prices.select("symbol").distinct(), "symbol", "left_anti")
        .withColumn("reason", F.when(has_prices, "no_rows").otherwise("empty_table"))
    )


def get_prices_as_of_request(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the latest price per request and symbol, using ticks that arrived by request time.

    An empty watchlist selects all symbols. Each request returns its first ``row_limit`` symbols.
    """
    prices = filter_usable_ticks(ticks)
    first_arrivals = checkpoint_dataframe(
        prices.groupBy("symbol").agg(F.min("arrived_at").alias("first_seen"))
    )
    matched = as_of_join(
        checkpoint_dataframe(_resolve_page_symbols(requests, first_arrivals)),
        prices,
        "tick",
        F.struct(*TICK_ORDER, "price"),
        key="symbol",
        probe_time=F.col("requested_at"),
        fact_time=F.col("arrived_at"),
    )
    return matched.select(
        "request_id", "symbol", "tick.tick_id", "tick.price", "tick.event_time"
    )


def find_oversized_volatility_requests(requests: DataFrame) -> DataFrame:
    """Return requests with more than ``MAX_VOLATILITY_SYMBOLS`` entries."""
    oversized = requests.filter(_entry_count() > MAX_VOLATILITY_SYMBOLS)
    return oversized.select(
        "request_id", _entry_count().alias("entries"), "requested_at"
    )


def compute_volatility_as_of_request(
    requests: DataFrame, quote_rows: DataFrame
) -> DataFrame:
    """Compute volatility per request and symbol over the complete hours in its lookback window.

    Quotes are pre-aggregated by hour and queries are deduplicated by symbol and range. Each query
    joins only the days it covers, so the join does not grow with the number of quotes or requests.
    """
    points = quote_rows.withColumn("hour", bucket_index("event_time", HOUR))
    hourly_stats = checkpoint_dataframe(
        summarise_volatility(points, "symbol", "hour").withColumn(
            "day", _hour_to_day("hour")
        )
    )
    day_bounds = hourly_stats.groupBy("symbol").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )

    query_key = ["symbol", "from_hour", "to_hour"]
    request_hour = bucket_index("requested_at", HOUR)
    lookback = F.coalesce("lookback_hours", F.lit(DEFAULT_HOURS))
    queries = requests.filter(
        (lookback > 0) & (_entry_count() <= MAX_VOLATILITY_SYMBOLS)
    ).select(
        "request_id",
        F.explode(F.array_distinct(split_symbols(_watchlist_or_default()))).alias(
            "symbol"
        ),
        (request_hour - lookback).alias("from_hour"),
        (request_hour - 1).alias("to_hour"),
    )
    from_day = F.greatest(_hour_to_day("from_hour"), "first_day")
    to_day = F.least(_hour_to_day("to_hour"), "last_day")
    covered_hours = (
        queries.select(*query_key)
        .distinct()
        .join(day_bounds, "symbol")
        .filter(from_day <= to_day)
        .withColumn("day", F.explode(F.sequence(from_day, to_day)))
        .join(hourly_stats, ["symbol", "day"])
        .filter("hour BETWEEN from_hour AND to_hour")
    )
    pooled_stats = compute_pooled_moments(
        covered_hours,
        query_key,
        count="data_points",
        mean="avg_volatility",
        least="min_volatility",
        greatest="max_volatility",
        stddev="volatility_stddev",
    )
    metric_columns = [name for name in pooled_stats.columns if name not in query_key]
    return salted_join(queries, pooled_stats, query_key).select(
        "request_id", "symbol", *metric_columns
    )


def _watchlist_or_default() -> Column:
    return F.coalesce("symbols", F.lit(DEFAULT_WATCHLIST))


def _entry_count() -> Column:
    return F.size(F.split(_watchlist_or_default(), ","))


def _hour_to_day(hour_column: str) -> Column:
    return F.floor(F.col(hour_column) / (DAY // HOUR))


def _resolve_page_symbols(requests: DataFrame, first_arrivals: DataFrame) -> DataFrame:
    """Return the symbols on each request's result page."""
    requests = requests.fillna({"row_limit": PAGE_SIZE}).filter("row_limit > 0")
    has_entries = F.exists(
        split_symbols("symbols"), lambda entry: entry != ""
    ).eqNullSafe(True)
    request_columns = ["request_id", "requested_at", "row_limit"]
    explicit_candidates = (
        requests.filter(has_entries)
        .select(
            *request_columns, F.explode(parse_valid_symbols("symbols")).alias("symbol")
        )
        .join(first_arrivals, "symbol")
    )
    wildcard_candidates = _find_page_candidates(
        requests.filter(~has_entries).select(*request_columns), first_arrivals
    )
    row_number = F.row_number().over(Window.partitionBy("request_id").orderBy("symbol"))
    return (
        explicit_candidates.unionByName(wildcard_candidates)
        .filter("first_seen <= requested_at")
        .withColumn("place", row_number)
        .filter("place <= row_limit")
        .select("request_id", "symbol", "requested_at")
    )


def _find_page_candidates(requests: DataFrame, first_arrivals: DataFrame) -> DataFrame:
    """Return the candidate page symbols for requests that select all symbols.

    Avoids a cross join with all symbols. For each day, a symbol's ``slot`` counts the symbols that
    sort before it and were known at the start of the day. This is a lower bound on its position in
    that day's pages, so a request only joins the slots below its limit.
    """
    requests = requests.withColumn("day", bucket_index("requested_at", DAY))
    preceding_window = (
        Window.partitionBy("day")
        .orderBy("symbol")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_seen_day = bucket_index("first_seen", DAY)
    slots = (
        first_arrivals.withColumn(
            "days", requests.select(F.collect_set("day")).scalar()
        )
        .select("symbol", "first_seen", F.explode("days").alias("day"))
        .filter(first_seen_day <= F.col("day"))
        .withColumn(
            "slot", F.count_if(first_seen_day < F.col("day")).over(preceding_window)
        )
    )
    page_size = F.least("row_limit", first_arrivals.select(F.count("*")).scalar())
    return (
        requests.withColumn("page_size", page_size)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("page_size") - 1)))
        .join(slots, ["day", "slot"])
        .drop("day", "slot", "page_size")
    )
