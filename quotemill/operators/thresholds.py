"""Alert thresholds that are learned from each symbol's own history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import TimestampLike
from quotemill.operators.alerts import SPIKE_THRESHOLD
from quotemill.operators.quotes import extract_change_magnitudes, hours_before
from quotemill.operators.scans import compute_exact_median
from quotemill.session import checkpoint_dataframe

# The most recent hours are held out from training as a test set.
TEST_HOURS = 24
MIN_TRAINING_TICKS = 20
# Three standard deviations of a normal distribution, in median absolute deviations.
MAD_MULTIPLIER = 4.4478


def learn_spike_thresholds(
    ticks: DataFrame, as_of: TimestampLike, test_hours: int = TEST_HOURS
) -> DataFrame:
    """Learn per-symbol spike thresholds and compare test alert counts with the fixed threshold.

    The threshold is three robust standard deviations above the median training change. Ticks are
    scanned once into a histogram by symbol and change size, which is used for both exact medians.
    """
    is_test = F.col("event_time") >= hours_before(as_of, test_hours)
    histogram = checkpoint_dataframe(
        extract_change_magnitudes(ticks)
        .filter("size > 0")
        .groupBy("symbol", "size")
        .agg(F.count_if(~is_test).alias("train"), F.count_if(is_test).alias("test"))
    )
    training = histogram.filter("train > 0")
    medians = checkpoint_dataframe(
        compute_exact_median(training, "symbol", "size", "train").withColumnRenamed(
            "median", "centre"
        )
    )
    deviations = training.join(medians, "symbol").selectExpr(
        "*", "abs(size - centre) AS distance"
    )
    learned_thresholds = medians.join(
        compute_exact_median(deviations, "symbol", "distance", "train"), "symbol"
    ).select(
        "symbol", (F.col("centre") + MAD_MULTIPLIER * F.col("median")).alias("learned")
    )

    def count_alerts(threshold: Column | float) -> Column:
        return F.sum(F.when(F.col("size") > threshold, F.col("test")).otherwise(0))

    has_enough_ticks = F.sum("train") >= MIN_TRAINING_TICKS
    fixed_alerts = count_alerts(SPIKE_THRESHOLD)
    return (
        histogram.join(learned_thresholds, "symbol", "left")
        .groupBy("symbol")
        .agg(
            F.sum("train").alias("train_ticks"),
            F.sum("test").alias("test_ticks"),
            F.when(has_enough_ticks, F.max("learned"))
            .otherwise(SPIKE_THRESHOLD)
            .alias("threshold"),
            F.when(has_enough_ticks, count_alerts(F.col("learned")))
            .otherwise(fixed_alerts)
            .alias("learned_alerts"),
            fixed_alerts.alias("fixed_alerts"),
        )
    )
