"""Queries over the stores that the pipeline maintains under ``store_dir``.

Symbols are case-insensitive. Lookback windows end at ``as_of``, which defaults to the current
time. Symbol and time filters are pushed down, so a query scans only a small part of a large store.
"""

from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators import analytics, dashboard, serving
from quotemill.operators.candles import (
    STORED_PERIODS,
    candles,
    validate_periods,
    roll_up_candles,
)
from quotemill.operators.quality import profile_dataset
from quotemill.operators.quotes import filter_last_hours
from quotemill.operators.serving import (
    DEFAULT_HOURS,
    HISTORY_LIMIT,
    PAGE_SIZE,
    filter_by_symbols,
)
from quotemill.operators.watchlists import DEFAULT_WATCHLIST, MAX_VOLATILITY_SYMBOLS
from quotemill.streaming.chain import MarketPipeline, MarketStores


def latest_prices(
    spark: SparkSession,
    store_dir: str,
    symbols: list[str] | None = None,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the latest price for the given symbols (all by default), sorted by symbol."""
    latest = filter_by_symbols(
        _open_stores(spark, store_dir).serving.price_rows(newest_only=True), symbols
    )
    return (
        latest.select("symbol", *serving.PRICE_COLUMNS).orderBy("symbol").limit(limit)
    )


def price_history(
    spark: SparkSession,
    store_dir: str,
    symbol: str,
    hours: int = DEFAULT_HOURS,
    limit: int = HISTORY_LIMIT,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a symbol's prices in the lookback window, newest first."""
    prices = _open_stores(spark, store_dir).serving.price_rows(
        since=_range_start_date(as_of, hours)
    )
    recent = filter_last_hours(
        filter_by_symbols(prices, [symbol]), _resolve_as_of(as_of), hours
    )
    latest = recent.orderBy(F.desc("event_time"), F.desc("tick_id")).limit(limit)
    return latest.select("symbol", *serving.PRICE_COLUMNS)


def latest_indicators(spark: SparkSession, store_dir: str, symbol: str) -> DataFrame:
    """Return a symbol's latest indicator reading, if any."""
    readings = _open_stores(spark, store_dir).serving.reading_rows(newest_only=True)
    return serving.get_latest_readings(filter_by_symbols(readings, [symbol]))


def anomalies(
    spark: SparkSession,
    store_dir: str,
    hours: int = DEFAULT_HOURS,
    limit: int = PAGE_SIZE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the anomalies in the lookback window with their full messages, newest first."""
    anomalies_df = _open_stores(spark, store_dir).serving.anomaly_rows(
        _range_start_date(as_of, hours)
    )
    latest = serving.get_latest_anomalies(
        anomalies_df, _resolve_as_of(as_of), hours, limit
    )
    return latest.drop("yyyymm").orderBy("list_rank")


def market_summary(
    spark: SparkSession, store_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return a one-row summary of known and active symbols, recent anomalies and top gainers."""
    store = _open_stores(spark, store_dir).serving
    latest = store.price_rows(newest_only=True)
    start_date = _range_start_date(as_of, DEFAULT_HOURS)
    recent_dfs = store.price_rows(since=start_date), store.anomaly_rows(start_date)
    return serving.summary(*recent_dfs, _resolve_as_of(as_of), latest)


def price_analytics(
    spark: SparkSession,
    store_dir: str,
    symbol: str,
    period_minutes: int = 60,
    hours: int = DEFAULT_HOURS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a symbol's candles in the lookback window with each one's change, newest first.

    Rolls up the longest stored period that divides ``period_minutes``, falling back to raw quotes.
    """
    validate_periods([period_minutes])
    stores = _open_stores(spark, store_dir)
    as_of = _resolve_as_of(as_of)
    if divisor_periods := [
        period for period in STORED_PERIODS if period_minutes % period == 0
    ]:
        stored_candles = stores.rows("candles").filter(
            F.col("period_minutes") == max(divisor_periods)
        )
        recent_candles = filter_last_hours(
            filter_by_symbols(stored_candles, [symbol]), as_of, hours, "period_start"
        )
        candles_df = roll_up_candles(recent_candles, period_minutes)
    else:
        quotes = filter_last_hours(
            filter_by_symbols(stores.analytics.quotes(), [symbol]), as_of, hours
        )
        candles_df = candles(quotes, [period_minutes])
    return analytics.build_candle_report(
        candles_df, as_of, period_minutes, hours
    ).orderBy("list_rank")


def chart(
    spark: SparkSession,
    store_dir: str,
    symbol: str,
    range_hours: int = DEFAULT_HOURS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a symbol's price chart points for the last 6, 24 or 168 hours, oldest first."""
    dashboard.check_range(range_hours)
    period_minutes = dashboard.CHART_PERIODS[range_hours]
    report = price_analytics(
        spark, store_dir, symbol, period_minutes, range_hours, as_of
    )
    return dashboard.chart_points(report, "symbol").orderBy("point_time")


def trends(
    spark: SparkSession,
    store_dir: str,
    symbols: list[str] | None = None,
    hours: int = DEFAULT_HOURS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the highest-confidence recent trend signals for the given symbols (all by default)."""
    stored_trends = _open_stores(spark, store_dir).rows(
        "market_trends", _range_start_date(as_of, hours)
    )
    symbol_trends = filter_by_symbols(stored_trends, symbols)
    recent = filter_last_hours(
        symbol_trends, _resolve_as_of(as_of), hours, "start_time"
    ).drop("yyyymm")
    return recent.orderBy(*map(F.desc, analytics.TREND_ORDER)).limit(PAGE_SIZE)


def volatility(
    spark: SparkSession,
    store_dir: str,
    symbols: list[str] | None = None,
    hours: int = DEFAULT_HOURS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the recent volatility of up to 20 symbols, most volatile first."""
    symbols = DEFAULT_WATCHLIST.split(",") if symbols is None else symbols
    if len(symbols) > MAX_VOLATILITY_SYMBOLS:
        raise ValueError(
            f"ask for at most {MAX_VOLATILITY_SYMBOLS} symbols, not {len(symbols)}"
        )
    stores = _open_stores(spark, store_dir)
    quote_rows = filter_by_symbols(
        stores.rows("price_analytics", _range_start_date(as_of, hours)), symbols
    )
    stored_candles = filter_by_symbols(
        stores.rows("candles", _range_start_date(as_of, hours)), symbols
    )
    points = analytics.get_volatility_points(
        quote_rows, stored_candles, _resolve_as_of(as_of), hours
    )
    # In this query an empty list selects no symbols rather than all of them.
    points = points if symbols else points.limit(0)
    return analytics.summarise_volatility(points, "symbol").orderBy(
        F.desc("avg_volatility")
    )


def indicator_history(
    spark: SparkSession,
    store_dir: str,
    symbol: str,
    hours: int = DEFAULT_HOURS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a symbol's indicator readings in the lookback window, newest first."""
    readings = _open_stores(spark, store_dir).rows(
        "indicator_history", _range_start_date(as_of, hours)
    )
    history = filter_by_symbols(readings, [symbol])
    return analytics.get_recent_indicators(
        history, _resolve_as_of(as_of), hours
    ).orderBy("list_rank")


def table_sizes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each table's row count and latest timestamp, as a quick freshness check."""
    sizes = [
        profile_dataset(table.read(), table.layout.time).select(
            F.lit(name).alias("table"), "row_count", "newest_time"
        )
        for name, table in _open_stores(spark, store_dir).tables.items()
    ]
    return reduce(DataFrame.union, sizes)


def loader_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count processed, rejected and skipped messages per store and topic."""
    stores = _open_stores(spark, store_dir)
    counts = [
        store.loader().counts().select(F.lit(name).alias("store"), "*")
        for name, store in (
            ("serving", stores.serving),
            ("analytics", stores.analytics),
        )
    ]
    return reduce(DataFrame.union, counts).orderBy("store", "topic")


def late_ticks(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count late ticks per window type, symbol and reason across all runs."""
    _open_stores(spark, store_dir)
    counts = [
        job.late.read()
        .groupBy(F.lit(job.kind).alias("kind"), "symbol", "reason")
        .count()
        for job in MarketPipeline(spark, store_dir).signals.windowed
    ]
    return reduce(DataFrame.union, counts).orderBy(F.desc("count"), "kind", "symbol")


def old_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """List folders superseded by newer versions or compaction, for a retention job to delete."""
    tables = _open_stores(spark, store_dir).tables
    paths = [
        (name, path) for name, table in tables.items() for path in table.superseded()
    ]
    return spark.createDataFrame(paths, "table string, path string")


def sql(
    spark: SparkSession, store_dir: str, statement: str, as_of: datetime | None = None
) -> DataFrame:
    """Run Spark SQL against the tables and the ``latest_prices`` and ``market_overview`` views."""
    stores = _open_stores(spark, store_dir)
    views = {name: stores.rows(name) for name in stores.tables}
    views["latest_prices"] = analytics.get_latest_quotes(
        stores.analytics.quotes()
    ).drop("origin_id")
    views["market_overview"] = analytics.build_market_overview(
        views["candles"], _resolve_as_of(as_of)
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def _open_stores(spark: SparkSession, store_dir: str) -> MarketStores:
    """Open the stores, failing on missing tables so a wrong path is not mistaken for no data."""
    stores = MarketStores(spark, store_dir)
    stores.serving.require_tables()
    stores.analytics.require_tables()
    return stores


def _range_start_date(as_of: datetime | None, hours: int) -> date | None:
    """Return the UTC start date of the lookback window, or None if the date is out of range."""
    try:
        return (_resolve_as_of(as_of).astimezone(UTC) - timedelta(hours=hours)).date()
    except OverflowError:
        return None


def _resolve_as_of(as_of: datetime | None) -> datetime:
    return as_of or datetime.now(UTC)
