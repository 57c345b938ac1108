"""Rolling indicators computed over a symbol's full history instead of resetting in each window.

``closes`` has the columns ``symbol``, ``period_start`` and ``close_price``, from either stored
candles of one period or :func:`quotemill.operators.quotes.get_closing_ticks`. A symbol has at most
one close per period, so window partitions grow with elapsed time rather than tick count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.labels import macd_state, rsi_state
from quotemill.functions.times import HOUR, floor_time
from quotemill.operators.indicators import (
    BAND_WIDTH,
    FAST_SPAN,
    NEUTRAL_RSI,
    SLOW_SPAN,
    SPAN,
    decay,
    relative_strength,
    weight,
)
from quotemill.operators.quotes import TICK_ORDER, filter_usable_ticks
from quotemill.operators.scans import compute_decayed_sums, with_running_aggregate

SIGNAL_SPAN = 9
# Differences below these fractions of the price are rounding noise, not a breakout or a crossover.
BAND_TOLERANCE = 1e-9
MACD_TOLERANCE = 1e-12
RSI_STATE_DECIMALS = 4

_EMA_SPANS = {"ema_12": FAST_SPAN, "ema_26": SLOW_SPAN}


def compute_bollinger_bands(
    closes: DataFrame, span: int = SPAN, num_stddev: float = BAND_WIDTH
) -> DataFrame:
    """Compute the rolling SMA, Bollinger Bands and breakout state over the last ``span`` closes."""
    sliding_window = _symbol_period_window().rowsBetween(1 - span, 0)
    close = F.col("close_price")
    sma = F.col("sma")
    spread = F.col("spread")
    upper = sma + spread
    lower = sma - spread
    tolerance = BAND_TOLERANCE * sma
    band_state = F.when(close - upper > tolerance, "above").when(
        lower - close > tolerance, "below"
    )
    return closes.withColumns(
        {
            "closes_used": F.count("*").over(sliding_window).cast("int"),
            "sma": F.avg(close).over(sliding_window),
            "spread": num_stddev * F.stddev_pop(close).over(sliding_window),
        }
    ).select(
        "symbol",
        "period_start",
        "close_price",
        "closes_used",
        "sma",
        upper.alias("bollinger_upper"),
        lower.alias("bollinger_lower"),
        band_state.otherwise("inside").alias("band_state"),
    )


def compute_sliding_rsi(closes: DataFrame, span: int = SPAN) -> DataFrame:
    """Compute RSI over the last ``span`` price changes. It is neutral until the window is full."""
    sliding_window = _symbol_period_window().rowsBetween(1 - span, 0)
    price_change, zero = F.col("step"), F.lit(0.0)
    rsi = F.when(
        F.col("steps") == span, relative_strength(F.col("gains"), F.col("losses"))
    )
    return (
        closes.withColumn(
            "step",
            F.col("close_price") - F.lag("close_price").over(_symbol_period_window()),
        )
        .withColumns(
            {
                "steps": F.count(price_change).over(sliding_window),
                "gains": F.sum(F.greatest(price_change, zero)).over(sliding_window),
                "losses": F.sum(F.greatest(-price_change, zero)).over(sliding_window),
            }
        )
        .select(
            "symbol",
            "period_start",
            "close_price",
            rsi.otherwise(NEUTRAL_RSI).alias("rsi"),
        )
        .withColumn("rsi_state", rsi_state(F.round("rsi", RSI_STATE_DECIMALS)))
    )


def find_macd_crossovers(closes: DataFrame) -> DataFrame:
    """Return the closes where MACD turns bullish or bearish, after the slow EMA's warm-up."""
    close = F.col("close_price")
    position = F.col("close_no")
    terms = closes.withColumn(
        "close_no", F.row_number().over(_symbol_period_window()).cast("bigint")
    ).select(
        "symbol",
        "close_no",
        F.struct("period_start", "close_price").alias("close"),
        *[
            (_ema_weight(span, position) * close).alias(name)
            for name, span in _EMA_SPANS.items()
        ],
    )
    decays = {name: decay(span) for name, span in _EMA_SPANS.items()}
    return (
        compute_decayed_sums(
            terms, decays, key="symbol", position="close_no", step="close"
        )
        .filter(position >= SLOW_SPAN)
        .withColumn("macd", F.col("ema_12") - F.col("ema_26"))
        .select("symbol", "close.period_start", "close_no", "close.close_price", "macd")
        .withColumn("macd_state", macd_state("macd", MACD_TOLERANCE * close))
        .withColumn("state_before", F.lag("macd_state").over(_symbol_period_window()))
        .filter("macd_state != state_before")
        .drop("state_before")
    )


def compute_hourly_macd(
    ticks: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Compute each symbol's continuous EMAs, MACD and signal line as of each hour's last tick.

    ``previous_state`` holds one earlier result row per symbol to resume from.

    The signal line is an EMA of MACD, which is built from EMAs of prices, so a naive approach takes
    two passes over the ticks. However, after ``n`` prices an EMA with decay ``d`` is a weighted
    sum, as is its signal line with decay ``e``. Swapping the order of summation leaves a geometric
    series::

        ema(n)    = sum of weight(i) * price(i) * d ** (n - i)
        signal(n) = gain * ema(n) - sum of residual_weight(i) * price(i) * e ** (n - i)
        gain      = (1 - e) * d / (d - e)

    ``signal_rest`` is the residual sum for the fast EMA minus that for the slow EMA. All three
    lines can therefore be computed in one pass.
    """
    position = F.col("prices_seen")
    price = F.col("price")
    prices = filter_usable_ticks(ticks).select("symbol", *TICK_ORDER, "price")
    numbered_prices = with_running_aggregate(
        prices, "prices_seen", F.sum, F.lit(1), keys=["symbol"], order=TICK_ORDER
    ).withColumn("hour_start", floor_time("event_time", HOUR))
    if previous_state is not None:
        offsets = previous_state.selectExpr(
            "symbol", "prices_seen AS seen", "hour_start AS reached"
        )
        numbered_prices = numbered_prices.join(offsets, "symbol", "left").withColumns(
            {
                "prices_seen": position + F.zeroifnull("seen"),
                # Assign late ticks to the last processed hour rather than an earlier one.
                "hour_start": F.greatest("hour_start", "reached"),
            }
        )
    residual_weight = _signal_residual_weight(
        FAST_SPAN, position
    ) - _signal_residual_weight(SLOW_SPAN, position)
    terms = numbered_prices.select(
        "symbol",
        "prices_seen",
        "hour_start",
        *[
            (_ema_weight(span, position) * price).alias(name)
            for name, span in _EMA_SPANS.items()
        ],
        (residual_weight * price).alias("signal_rest"),
    )
    if previous_state is not None:
        terms = terms.union(
            previous_state.withColumn("hour_start", F.lit(None)).select(*terms.columns)
        )

    decays = {
        name: decay(span)
        for name, span in {**_EMA_SPANS, "signal_rest": SIGNAL_SPAN}.items()
    }
    fast_ema = F.col("ema_12")
    slow_ema = F.col("ema_26")
    signal = (
        _signal_gain(FAST_SPAN) * fast_ema
        - _signal_gain(SLOW_SPAN) * slow_ema
        - F.col("signal_rest")
    )
    zero_during_warmup = F.when(position < SLOW_SPAN, 0.0)
    return (
        compute_decayed_sums(
            terms, decays, key="symbol", position="prices_seen", step="hour_start"
        )
        .filter(F.isnotnull("hour_start"))
        .withColumn("macd_line", zero_during_warmup.otherwise(fast_ema - slow_ema))
        .withColumn("macd_signal", zero_during_warmup.otherwise(signal))
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, choosing the earliest on ties."""
    prices = filter_usable_ticks(ticks).select("symbol", *TICK_ORDER, "price")
    # Negate the timestamp so that max picks the earliest of equal prices.
    peak_candidate = F.struct(
        "price", (-F.unix_micros("event_time")).alias("earliness")
    )
    prices_with_peaks = with_running_aggregate(
        prices, "peak", F.max, peak_candidate, keys=["symbol"], order=TICK_ORDER
    )
    drawdown = 100 * (F.col("peak.price") - F.col("price")) / F.col("peak.price")
    drawdown_details = F.struct(
        drawdown.alias("drawdown_pct"),
        F.col("peak.price").alias("peak_price"),
        F.timestamp_micros(-F.col("peak.earliness")).alias("peak_time"),
        F.col("price").alias("trough_price"),
        F.col("event_time").alias("trough_time"),
    )
    return (
        prices_with_peaks.groupBy("symbol")
        .agg(
            F.min_by(drawdown_details, F.struct(-drawdown, *TICK_ORDER)).alias("worst")
        )
        .select("symbol", "worst.*")
    )


def _symbol_period_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("period_start")


def _ema_weight(span: int, position: Column) -> Column:
    """Return a price's initial EMA weight. The first price seeds the EMA with a weight of 1."""
    return F.when(position == 1, 1.0).otherwise(weight(span))


def _signal_gain(span: int) -> float:
    """Return the coefficient of an EMA in its signal line, excluding the ``signal_rest`` term."""
    return weight(SIGNAL_SPAN) * decay(span) / (decay(span) - decay(SIGNAL_SPAN))


def _signal_residual_weight(span: int, position: Column) -> Column:
    """Return a price's weight in ``signal_rest``.

    MACD is 0 during the slow EMA's warm-up, so until then a price decays at the EMA's rate rather
    than the signal line's.
    """
    decay_ratio = decay(span) / decay(SIGNAL_SPAN)
    remaining_warmup = F.greatest(SLOW_SPAN - position, F.lit(0))
    return (
        _ema_weight(span, position)
        * (_signal_gain(span) / decay_ratio)
        * F.pow(decay_ratio, remaining_warmup)
    )
