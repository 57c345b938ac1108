"""Backtests that use the dashboard's indicator labels as trading signals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import percent_change
from quotemill.operators.technicals import compute_sliding_rsi


def backtest_rsi_strategy(closes: DataFrame) -> DataFrame:
    """Backtest buying when oversold and selling when overbought, returning one row per trade.

    Orders fill at the next close with no transaction costs. A position is therefore open exactly
    when the last non-``Normal`` label was ``Oversold``, so no loop over the closes is needed. A
    ``still_open`` position is valued at the last close; ``equity`` compounds the trade returns.
    """
    by_period = Window.partitionBy("symbol").orderBy("period_start")
    long_signal = F.when(
        F.col("rsi_state") != "Normal", F.col("rsi_state") == "Oversold"
    )
    previous_signal = F.last(long_signal, ignorenulls=True).over(
        by_period.rowsBetween(Window.unboundedPreceding, -1)
    )
    growth = F.product(F.col("exit_price") / F.col("entry_price"))
    return (
        compute_sliding_rsi(closes)
        .withColumn("held", F.coalesce(previous_signal, F.lit(False)))
        .withColumn("was_held", F.lag("held", default=False).over(by_period))
        .withColumn(
            "trade_no", F.count_if(F.col("held") & ~F.col("was_held")).over(by_period)
        )
        .filter("held OR was_held")
        .groupBy("symbol", F.col("trade_no").cast("int").alias("trade_no"))
        .agg(
            F.min("period_start").alias("entry_period"),
            F.min_by("close_price", "period_start").alias("entry_price"),
            F.max("period_start").alias("exit_period"),
            F.max_by("close_price", "period_start").alias("exit_price"),
            F.bool_and("held").alias("still_open"),
        )
        .withColumn("return_pct", percent_change("entry_price", "exit_price"))
        .withColumn(
            "equity", growth.over(Window.partitionBy("symbol").orderBy("trade_no"))
        )
    )
