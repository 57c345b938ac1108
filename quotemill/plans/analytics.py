"""Historical reports. The as-of time is the latest arrival time, so reruns are deterministic."""

from pyspark.sql import Column, DataFrame, SparkSession

from quotemill.operators import analytics, correlation, market, technicals
from quotemill.operators.candles import STORED_PERIODS, candles
from quotemill.operators.history_rows import (
    union_quotes,
    union_trends,
    build_quote_analytics,
    ticks_to_quotes,
)
from quotemill.operators.quotes import (
    filter_last_hours,
    get_max_timestamp,
    filter_usable_ticks,
)
from quotemill.operators.serving import DEFAULT_HOURS, anomaly_rows, filter_by_symbols
from quotemill.session import new_work_folder
from quotemill.sources.inputs import read_table, stream_table
from quotemill.streaming.deviations import SnapshotDeviation


def price_analytics_report(
    spark: SparkSession,
    data_dir: str,
    symbols: list[str] | None = None,
    period_minutes: int = 60,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Report each symbol's recent candles with their absolute and percent change.

    One row per symbol and candle that starts in the last ``hours``, numbered from the latest.
    Periods other than the seven allowed ones are rejected.
    """
    quotes, as_of = _read_recent_quotes(spark, data_dir, symbols, hours)
    return analytics.build_candle_report(
        candles(quotes, [period_minutes]), as_of, period_minutes, hours
    )


def volatility_analysis(
    spark: SparkSession,
    data_dir: str,
    symbols: list[str] | None = None,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Summarise each symbol's recent volatility over its quotes and stored candle periods.

    Pools each quote's absolute 24-hour change with each candle's price standard deviation.
    ``volatility_by_period`` reports them separately.
    """
    points = _build_volatility_points(spark, data_dir, symbols, hours)
    return analytics.summarise_volatility(points, "symbol")


def volatility_by_period(
    spark: SparkSession,
    data_dir: str,
    symbols: list[str] | None = None,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Summarise recent volatility per symbol and period, keeping percent and price units separate.

    Period 1 holds the quotes' absolute 24-hour changes; periods 5, 60 and 1440 hold the
    standard deviations of their candles' prices.
    """
    points = _build_volatility_points(spark, data_dir, symbols, hours)
    return analytics.summarise_volatility(points, "symbol", "period_minutes")


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and volume of every traded pair and every polled coin.

    Follows the history store's rules: any finite price is accepted, and a missing volume is 0.
    """
    ticks = read_table(spark, data_dir, "ticks")
    snapshots = read_table(spark, data_dir, "market_snapshots")
    return analytics.get_latest_quotes(union_quotes(ticks, snapshots)).drop("origin_id")


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol count, average range and total volume of the latest daily candles.

    One row, from the days that start in the last 24 hours. The range is in percent of the mean low.
    """
    quotes, as_of = _read_recent_quotes(spark, data_dir, None, DEFAULT_HOURS)
    return analytics.build_market_overview(
        candles(quotes, [max(STORED_PERIODS)]), as_of
    )


def top_market_trends(
    spark: SparkSession,
    data_dir: str,
    symbols: list[str] | None = None,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Rank recent trend predictions by confidence, per symbol and for the whole market.

    Every market snapshot and alert counts as a prediction. Returns the top 100 per symbol; the
    overall top 100 also have a ``market_rank``.
    """
    snapshots = read_table(spark, data_dir, "market_snapshots")
    alerts = read_table(spark, data_dir, "alert_inbox")
    as_of = get_max_timestamp(
        snapshots.select("arrived_at").union(alerts.select("arrived_at"))
    )
    trends = filter_by_symbols(union_trends(snapshots, alerts), symbols)
    return analytics.get_top_trends(trends, as_of, hours)


def recent_indicator_history(
    spark: SparkSession,
    data_dir: str,
    symbols: list[str] | None = None,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Return each symbol's latest indicator readings within the lookback window.

    Up to 100 per symbol, with the history column names. Zeros and out-of-range values are kept.
    """
    inbox = read_table(spark, data_dir, "indicator_inbox")
    history = filter_by_symbols(analytics.to_indicator_history(inbox), symbols)
    return analytics.get_recent_indicators(history, get_max_timestamp(inbox), hours)


def market_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly history of the market summary counts.

    One row per hour with prices: known, active and new symbol counts as of the end of the hour, and
    the anomaly count for the trailing 24 hours.
    """
    prices = filter_usable_ticks(read_table(spark, data_dir, "ticks"))
    return market.build_summary_history(
        prices, anomaly_rows(read_table(spark, data_dir, "alert_inbox"))
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market breadth by counting the coins that were up, down or flat in each hour.

    Each coin is counted once per hour, using the 24-hour change of its last snapshot. The median
    change is exact.
    """
    return market.compute_market_breadth(
        read_table(spark, data_dir, "market_snapshots")
    )


def market_cap_ranking(
    spark: SparkSession, data_dir: str, limit: int = market.TOP_COINS
) -> DataFrame:
    """Rank each day's largest coins, with their market share and previous day's rank.

    Coins are ranked by the market cap in their last snapshot of the UTC day.
    """
    return market.rank_coins_by_market_cap(
        read_table(spark, data_dir, "market_snapshots"), limit
    )


def trend_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate one-hour trend predictions against subsequent price moves.

    Each snapshot's prediction is scored on the coin's last price within the following hour. One row
    per coin and direction; a hit rate near 50% means the predictions are no better than chance.
    """
    return market.compute_trend_hit_rates(
        read_table(spark, data_dir, "market_snapshots")
    )


def snapshot_price_deviation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the polled fallback prices against the live ticks as both arrive.

    One row per snapshot, compared with its pair's last tick in the preceding five minutes. A late
    tick updates the comparison.
    """
    job = SnapshotDeviation(spark, output or new_work_folder(spark, "deviations"))
    snapshots = stream_table(spark, data_dir, "market_snapshots")
    job.catch_up(snapshots, stream_table(spark, data_dir, "ticks"))
    return (
        job.deviations.read()
        .drop("event_time", "tick_time")
        .withColumnRenamed("symbol", "pair")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown.

    One row per symbol with the drawdown in percent, and the price and time of its peak and trough.
    """
    return technicals.compute_max_drawdowns(read_table(spark, data_dir, "ticks"))


def return_correlations(
    spark: SparkSession, data_dir: str, at_least: float | None = None
) -> DataFrame:
    """Compute pairwise correlations between symbols' hourly returns.

    One row per symbol pair with at least 12 overlapping hours of log returns, with their Pearson
    correlation. Set ``at_least`` to keep only strongly correlated pairs.
    """
    series = correlation.build_return_series(read_table(spark, data_dir, "ticks"))
    return correlation.compute_correlations(series, at_least)


def strongly_correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    at_least: float = correlation.MIN_EDGE_CORRELATION,
) -> DataFrame:
    """Return hourly return correlations for symbol pairs that meet the ``at_least`` threshold.

    These are the edges for ``correlated_symbol_groups``. Weaker pairs are dropped within each task.
    """
    return return_correlations(spark, data_dir, at_least)


def correlated_symbol_groups(
    spark: SparkSession,
    data_dir: str,
    at_least: float = correlation.MIN_EDGE_CORRELATION,
) -> DataFrame:
    """Group correlated symbols so that their alerts can be treated as one event.

    Groups are connected components, with an edge wherever the hourly return correlation meets
    ``at_least``. One row per symbol; each group is named after its first symbol.
    """
    series = correlation.build_return_series(read_table(spark, data_dir, "ticks"))
    return correlation.find_correlated_groups(series, at_least)


def _read_recent_quotes(
    spark: SparkSession, data_dir: str, symbols: list[str] | None, hours: int
) -> tuple[DataFrame, Column]:
    """Return recent quotes and the as-of time. Candles starting in range need no older ticks."""
    ticks = read_table(spark, data_dir, "ticks")
    as_of = get_max_timestamp(ticks)
    return (
        ticks_to_quotes(
            filter_by_symbols(filter_last_hours(ticks, as_of, hours), symbols)
        ),
        as_of,
    )


def _build_volatility_points(
    spark: SparkSession, data_dir: str, symbols: list[str] | None, hours: int
) -> DataFrame:
    quotes, as_of = _read_recent_quotes(spark, data_dir, symbols, hours)
    period_candles = candles(quotes, STORED_PERIODS)
    points = analytics.get_volatility_points(
        build_quote_analytics(quotes), period_candles, as_of, hours
    )
    # Here an empty list selects no symbols rather than all symbols.
    return points.limit(0) if symbols == [] else points
