"""Plans for candles and the series derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.times import HOUR, MINUTE
from quotemill.operators import backtests, technicals
from quotemill.operators.candles import (
    ALLOWED_PERIODS,
    CANDLE_VALUE_COLUMNS,
    CANDLE_KEY,
    candles,
    forward_fill_closes,
    reaggregate_candles,
)
from quotemill.operators.history_rows import union_quotes, ticks_to_quotes
from quotemill.operators.quotes import (
    get_closing_ticks,
    get_last_complete_day,
    get_max_timestamp,
)
from quotemill.session import new_work_folder
from quotemill.sources.inputs import read_table, stream_table
from quotemill.streaming.rollups import CandleRollup, DailyCandleMerge, PriceAggregates

BASE_CANDLE_MINUTES = 5


def candle_rollup_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update 5-minute, hourly and daily candles from ticks and market snapshots.

    The ``candles`` table has one row per symbol, period and start time. Late quotes update their
    candles, so the result always matches a batch run over all quotes.
    """
    ticks = stream_table(spark, data_dir, "ticks")
    quotes = union_quotes(ticks, stream_table(spark, data_dir, "market_snapshots"))
    job = CandleRollup(spark, output or new_work_folder(spark, "candles")).catch_up(
        quotes
    )
    return job.candles.read().select(*CANDLE_KEY, *CANDLE_VALUE_COLUMNS)


def candle_daily_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    through: date | None = None,
    final: bool = False,
) -> DataFrame:
    """Merge daily loads into stored hourly candles, updating those affected by late ticks.

    Each UTC arrival date is one load and is merged once, up to ``through``. With an ``output`` to
    resume from, the latest day is deferred as incomplete, unless the input is ``final``.
    """
    ticks = read_table(spark, data_dir, "ticks")
    if output and not (through or final):
        through = get_last_complete_day(ticks)
    job = DailyCandleMerge(spark, output or new_work_folder(spark, "daily-candles"))
    merged = job.catch_up(ticks, through).candles.read()
    return merged.select(
        "symbol",
        "period_start",
        *CANDLE_VALUE_COLUMNS,
        "quote_count",
        "loads",
        "last_load"
    )


def price_aggregates_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_seconds: int = HOUR,
) -> DataFrame:
    """Upsert windowed price aggregates as late and corrected ticks arrive.

    One row per symbol and window with mean, minimum and maximum price, volume and percent change.
    Ticks are deduplicated by symbol, time and source, keeping the last to arrive.
    """
    job = PriceAggregates(
        spark, output or new_work_folder(spark, "aggregates"), window_seconds
    )
    return job.catch_up(stream_table(spark, data_dir, "ticks")).aggregates.read()


def candles_all_periods(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = ALLOWED_PERIODS
) -> DataFrame:
    """Build candles for every supported period.

    One row per symbol, period and bucket with quotes: open, high, low, close, mean, total volume
    and price standard deviation. Periods other than the seven allowed ones are rejected.
    """
    period_candles = candles(
        ticks_to_quotes(read_table(spark, data_dir, "ticks")), periods
    )
    return period_candles.select(*CANDLE_KEY, *CANDLE_VALUE_COLUMNS, "quote_count")


def candle_reaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll 5-minute candles up into the periods that are not stored.

    The 15, 30 and 240-minute candles use only the published columns of the base candles, so
    ``avg_price`` is the unweighted mean of their means.
    """
    base_candles = candles_all_periods(spark, data_dir, [BASE_CANDLE_MINUTES])
    return reaggregate_candles(base_candles, (15, 30, 240))


def candles_gap_filled(
    spark: SparkSession, data_dir: str, hours: int = 168
) -> DataFrame:
    """Build a continuous hourly price series per symbol, forward-filling hours without ticks.

    One row per symbol and hour in the range, starting at its first tick, for charts and models.
    ``carried`` marks the forward-filled hours.
    """
    ticks = read_table(spark, data_dir, "ticks")
    return forward_fill_closes(ticks, get_max_timestamp(ticks), hours)


def candle_bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling Bollinger bands over each symbol's 5-minute closes and flag breakouts.

    The bands are two standard deviations from the mean of the last 14 closes. One row per close;
    buckets without ticks are skipped.
    """
    return technicals.compute_bollinger_bands(_read_base_closes(spark, data_dir))


def candle_rsi_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling RSI over each symbol's 5-minute closes and label its extremes.

    One row per close. The RSI uses the last 14 price changes and is neutral until 14 are available.
    A symbol is overbought above 70 and oversold below 30.
    """
    return technicals.compute_sliding_rsi(_read_base_closes(spark, data_dir))


def candle_macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MACD crossovers in each symbol's 5-minute closes.

    MACD is the 12-period EMA minus the 26-period EMA, computed over the symbol's full
    history. A symbol's rows alternate between bullish and bearish.
    """
    return technicals.find_macd_crossovers(_read_base_closes(spark, data_dir))


def rsi_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an RSI strategy: buy when oversold, sell when overbought.

    Orders fill at the next 5-minute close, without costs. One row per trade with its return and the
    symbol's compounded ``equity``; an open position is valued at the last close.
    """
    return backtests.backtest_rsi_strategy(_read_base_closes(spark, data_dir))


def _read_base_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_closing_ticks(
        read_table(spark, data_dir, "ticks"), BASE_CANDLE_MINUTES * MINUTE
    )
