"""Queries against the serving store.

The queries use three schemas. The serving store exposes its tables in these schemas, and the
first three functions in this module derive them from the raw tables.

* prices: ``tick_id``, ``symbol`` and :data:`PRICE_COLUMNS`
* readings: ``reading_id``, ``symbol``, ``processed_at`` and the indicator values
* anomalies: ``alert_id``, ``symbol``, ``alert_type``, ``description``, ``severity``, ``event_time``
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampType

from quotemill.functions.columns import union_by_name
from quotemill.functions.labels import (
    alert_type_or_unknown,
    alert_description,
    alert_severity,
)
from quotemill.functions.numbers import nonzero_or_null
from quotemill.functions.payloads import to_json_object
from quotemill.functions.symbols import has_symbol, is_valid_symbol, tidy_entry
from quotemill.functions.times import TimestampLike, format_iso_time
from quotemill.operators.indicators import INDICATOR_VALUES
from quotemill.operators.quotes import (
    TICK_ORDER,
    hours_before,
    filter_last_hours,
    deduplicate_by_price_key,
    filter_usable_ticks,
)
from quotemill.operators.ranking import (
    last_per_group,
    rank_alphabetically,
    top_overall,
    top_per_group,
)

PRICE_COLUMNS = (
    "price",
    "event_time",
    "volume",
    "high_24h",
    "low_24h",
    "change_24h",
    "source",
)

# Default query limits and lookback periods.
PAGE_SIZE = 100
HISTORY_LIMIT = 1000
TOP_MOVERS = 5
DEFAULT_HOURS = 24
ACTIVE_HOURS = 1


def price_rows(ticks: DataFrame) -> DataFrame:
    """Convert usable ticks to the prices schema."""
    return filter_usable_ticks(ticks).select(
        "tick_id",
        "symbol",
        "price",
        "event_time",
        nonzero_or_null("volume").alias("volume"),
        nonzero_or_null("high").alias("high_24h"),
        nonzero_or_null("low").alias("low_24h"),
        nonzero_or_null("price_change").alias("change_24h"),
        "source",
    )


def reading_rows(inbox: DataFrame) -> DataFrame:
    """Convert the indicator inbox to readings, dropping rows with no symbol or out-of-range RSI."""
    return inbox.filter(
        has_symbol() & (F.isnull("rsi") | F.col("rsi").between(0, 100))
    ).select(
        "reading_id",
        "symbol",
        "processed_at",
        *[nonzero_or_null(name).alias(name) for name in INDICATOR_VALUES],
    )


def anomaly_rows(inbox: DataFrame) -> DataFrame:
    """Convert the alert inbox to anomalies, dropping rows with no symbol."""
    return inbox.filter(has_symbol()).select(
        "alert_id",
        "symbol",
        alert_type_or_unknown("alert_type").alias("alert_type"),
        alert_description("alert_type", "symbol").alias("description"),
        alert_severity("alert_type").alias("severity"),
        "event_time",
    )


def filter_by_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter by user-supplied symbols, if any are given. Malformed symbols match nothing.

    Normalization is constant-folded, so the filter is pushed down to the scan. Apply it before any
    query here or in :mod:`quotemill.operators.analytics` to restrict that query to these symbols.
    """
    if not symbols:
        return df
    normalized_symbols = [tidy_entry(F.lit(symbol)) for symbol in symbols]
    valid_symbols = [
        F.when(is_valid_symbol(symbol), symbol) for symbol in normalized_symbols
    ]
    return df.filter(F.col("symbol").isin(valid_symbols))


def newest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price row for each symbol. A correction supersedes the original."""
    return last_per_group(prices, ["symbol"], TICK_ORDER)


def build_price_listing(prices: DataFrame) -> DataFrame:
    """Return the latest prices with a ``list_rank`` in symbol order for pagination."""
    ranked_prices = rank_alphabetically(newest_prices(prices), "symbol", "list_rank")
    return ranked_prices.select("symbol", "list_rank", *PRICE_COLUMNS)


def get_recent_prices(
    prices: DataFrame,
    as_of: TimestampLike,
    hours: int = DEFAULT_HOURS,
    limit: int = HISTORY_LIMIT,
) -> DataFrame:
    """Return each symbol's latest ``limit`` prices in the last ``hours``, after corrections."""
    recent_prices = deduplicate_by_price_key(filter_last_hours(prices, as_of, hours))
    ranked_prices = top_per_group(
        recent_prices, ["symbol"], TICK_ORDER, limit, "list_rank"
    )
    return ranked_prices.select("symbol", "list_rank", *PRICE_COLUMNS)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each symbol, without forward-filling nulls."""
    latest_readings = last_per_group(
        readings, ["symbol"], ["processed_at", "reading_id"]
    )
    return latest_readings.select("symbol", "processed_at", *INDICATOR_VALUES)


def get_latest_anomalies(
    anomalies: DataFrame,
    as_of: TimestampLike,
    hours: int = DEFAULT_HOURS,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the latest ``limit`` anomalies in the last ``hours``."""
    recent_anomalies = filter_last_hours(anomalies, as_of, hours)
    return top_overall(recent_anomalies, ["event_time", "alert_id"], limit, "list_rank")


def get_latest_changes(
    prices: DataFrame, as_of: TimestampLike, hours: int = ACTIVE_HOURS
) -> DataFrame:
    """Return each symbol's latest non-null change in the last ``hours``, with that row's price."""
    changes = filter_last_hours(prices, as_of, hours).filter(F.isnotnull("change_24h"))
    return last_per_group(
        changes.select("symbol", "price", "change_24h", *TICK_ORDER),
        ["symbol"],
        ["event_time", "change_24h", "tick_id"],
    ).drop(*TICK_ORDER)


def get_top_movers(
    prices: DataFrame,
    as_of: TimestampLike,
    hours: int = ACTIVE_HOURS,
    limit: int = TOP_MOVERS,
) -> DataFrame:
    """Return the top gainers and losers from :func:`get_latest_changes`."""
    latest_changes = get_latest_changes(prices, as_of, hours)
    gainers, losers = (
        top_overall(
            latest_changes, [sort_key, "symbol"], limit, "list_rank", ascending=True
        ).select(F.lit(side).alias("side"), "*")
        for side, sort_key in (
            ("gainer", -F.col("change_24h")),
            ("loser", F.col("change_24h")),
        )
    )
    return gainers.union(losers)


def count_symbols(prices: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return one row counting all priced symbols and those quoted in the last hour."""
    is_active = F.col("last_quoted") >= hours_before(as_of, ACTIVE_HOURS)
    return (
        prices.groupBy("symbol")
        .agg(F.max("event_time").alias("last_quoted"))
        .agg(
            F.count("*").alias("total_symbols"),
            F.count_if(is_active).alias("active_symbols_1h"),
        )
    )


def count_recent_anomalies(anomalies: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return one row with the number of anomalies in the last 24 hours."""
    return filter_last_hours(anomalies, as_of, DEFAULT_HOURS).agg(
        F.count("*").alias("anomalies_24h")
    )


def summary(
    prices: DataFrame,
    anomalies: DataFrame,
    as_of: TimestampLike,
    latest_prices: DataFrame | None = None,
) -> DataFrame:
    """Return a one-row market summary: total and active symbols, recent anomalies and top gainers.

    If ``latest_prices`` provides each symbol's latest price, only the last hour of ``prices`` is
    read.
    """
    sorted_gainers = F.sort_array(F.collect_list(F.struct("list_rank", "symbol")))
    gainers = get_top_movers(prices, as_of).filter("side = 'gainer'")
    metric_dfs = [
        count_symbols(prices if latest_prices is None else latest_prices, as_of),
        count_recent_anomalies(anomalies, as_of),
        gainers.agg(sorted_gainers["symbol"].alias("top_gainers")),
    ]
    metrics = union_by_name(metric_dfs)
    return metrics.agg(
        F.lit(as_of).alias("as_of"),
        *[F.max(name).alias(name) for name in metrics.columns],
    )


def with_api_document(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add a ``document`` column with the API's JSON. ``fields`` maps JSON keys to column names.

    Decimals are serialized as plain numbers and timestamps as ISO-8601 strings. Nulls are included.
    """
    values = []
    for key, name in fields.items():
        match df.schema[name].dataType:
            case TimestampType():
                values.append(format_iso_time(name).alias(key))
            case DecimalType():
                values.append(F.col(name).cast("double").alias(key))
            case _:
                values.append(F.col(name).alias(key))
    return df.withColumn("document", to_json_object(*values))


def to_api_documents(df: DataFrame) -> DataFrame:
    """Serialize each row, with all its columns, to a JSON ``document``."""
    return with_api_document(df, {name: name for name in df.columns}).select("document")


def to_price_documents(prices: DataFrame) -> DataFrame:
    """Deduplicate prices by price key and serialize each to a JSON document."""
    fields = {name: name for name in ("symbol", *PRICE_COLUMNS) if name != "event_time"}
    deduplicated_prices = deduplicate_by_price_key(prices).withColumn(
        "iso_time", format_iso_time("event_time")
    )
    documents = with_api_document(
        deduplicated_prices, fields | {"timestamp": "iso_time"}
    )
    return documents.select("tick_id", "symbol", "iso_time", "document")
