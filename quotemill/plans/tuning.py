"""Approximate statistics and models for capacity planning and alert tuning."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import HOUR, floor_time
from quotemill.operators import behaviour, estimates, forecasts, thresholds
from quotemill.operators.quotes import hours_before, get_max_timestamp
from quotemill.session import checkpoint_dataframe, new_work_folder
from quotemill.sources.files import require_new_folder
from quotemill.sources.inputs import read_table
from quotemill.sources.tables import KeyedTable, TableLayout

DAILY_SKETCHES = TableLayout(
    "event_date date, tick_count bigint, symbol_sketch binary, price_key_sketch binary"
)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct symbol and price key counts, per day and overall.

    Daily sketches are saved at ``output`` and can be merged over any date range without the ticks.
    """
    table = KeyedTable(
        spark, output or new_work_folder(spark, "sketches"), DAILY_SKETCHES
    )
    sketches = table.replace(
        estimates.build_daily_sketches(read_table(spark, data_dir, "ticks"))
    ).read()
    daily_counts = estimates.estimate_distinct_counts(
        sketches, F.col("event_date").cast("string").alias("span")
    )
    return daily_counts.union(
        estimates.estimate_distinct_counts(sketches).select(F.lit("all"), "*")
    )


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery latency per feed and day.

    Latency is the broker timestamp minus the producer timestamp. Quantiles have a rank error of at
    most 0.1%; the count and maximum are exact.
    """
    return estimates.estimate_delivery_latency(read_table(spark, data_dir, "ticks"))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's distribution of changes with the fixed alert thresholds.

    Returns one row per symbol with approximate quantiles of the absolute change and exact counts
    of changes above each threshold.
    """
    return estimates.estimate_change_quantiles(read_table(spark, data_dir, "ticks"))


def approx_hot_symbols(
    spark: SparkSession, data_dir: str, share: float = estimates.HOT_SYMBOL_SHARE
) -> DataFrame:
    """Find the symbols that are hot keys in each broker partition.

    A symbol is hot if it accounts for at least ``share`` of its partition's ticks. This skew limits
    the benefit of adding partitions.
    """
    return estimates.find_hot_symbols(read_table(spark, data_dir, "ticks"), share)


def symbol_behaviour_clusters(
    spark: SparkSession, data_dir: str, classes: int = behaviour.BEHAVIOUR_CLUSTERS
) -> DataFrame:
    """Cluster symbols by activity and volatility so that alerts can be tuned per cluster.

    Runs k-means on three standardised features: log tick count, mean absolute change and spike
    rate. The clusters are deterministic for a given input.
    """
    return behaviour.cluster_symbols_by_behaviour(
        read_table(spark, data_dir, "ticks"), classes
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next-hour volatility from its latest hourly volatility.

    Volatility is the mean absolute change. A separate least-squares regression is fitted for each
    symbol with at least ten pairs of consecutive hours.
    """
    return forecasts.forecast_volatility(read_table(spark, data_dir, "ticks"))


def spike_early_warning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model to predict next-hour volatility spikes and score the held-out last day.

    Fits a logistic regression on each hour's peak and last change. The model is saved to the new
    folder ``output``, so that ``spike_outlook`` can score later hours without retraining.
    """
    output = require_new_folder(spark, output or new_work_folder(spark, "spike-model"))
    ticks = read_table(spark, data_dir, "ticks")
    cutoff = hours_before(
        floor_time(get_max_timestamp(ticks), HOUR), forecasts.TEST_HOURS
    )
    examples = checkpoint_dataframe(
        forecasts.build_spike_examples(ticks).filter(F.isnotnull("spiked"))
    )
    # Labels come from the following hour, which must also end before the cutoff to avoid leakage.
    model = forecasts.fit_spike_model(
        examples.filter(F.col("hour_start") < hours_before(cutoff, 1))
    )
    model.save(output)
    scored = forecasts.score_spikes(
        model, examples.filter(F.col("hour_start") >= cutoff)
    )
    return scored.select("symbol", "hour_start", "peak_change", "spiked", "score")


def spike_outlook(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each symbol's probability of a volatility spike in the hour after its latest one.

    ``model_dir`` is the path of a model saved by ``spike_early_warning``. If omitted, a model is
    fitted on all labelled hours.
    """
    examples = checkpoint_dataframe(
        forecasts.build_spike_examples(read_table(spark, data_dir, "ticks"))
    )
    if model_dir:
        model = PipelineModel.load(model_dir)
    else:
        model = forecasts.fit_spike_model(examples)
    return forecasts.predict_next_hour_spikes(model, examples)


def learned_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a spike threshold per symbol and backtest it against the fixed one on the last day.

    The threshold is three robust standard deviations above the median of the symbol's earlier
    absolute changes. It defaults to 2.5 when there are fewer than 20 samples.
    """
    ticks = read_table(spark, data_dir, "ticks")
    return thresholds.learn_spike_thresholds(ticks, get_max_timestamp(ticks))
