"""Means and standard deviations that can be merged from partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def population_stddev(value_col: str) -> Column:
    """Return the population standard deviation, or exactly 0 when all values are equal."""
    return F.when(F.min(value_col) == F.max(value_col), 0.0).otherwise(
        F.stddev_pop(value_col)
    )


def compute_pooled_moments(
    partial_stats: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    count: str,
    mean: str,
    least: str,
    greatest: str,
    stddev: str,
) -> DataFrame:
    """Merge partial statistics by ``keys``. The keyword arguments name the statistic columns.

    Deviations are measured from the pooled mean to avoid the catastrophic cancellation caused by
    squaring raw prices. This requires a window before the aggregation (sharing its shuffle), so
    each key should have a bounded number of rows, such as one per hour of a time range.
    """
    total_count = F.sum(count)
    weighted_sum = F.sum(F.col(count) * F.col(mean))
    key_window = Window.partitionBy(*keys)
    deviation = F.col(mean) - weighted_sum.over(key_window) / total_count.over(
        key_window
    )
    sum_of_squares = F.col(count) * (F.pow(stddev, 2) + F.pow(deviation, 2))
    all_equal = F.min(least) == F.max(greatest)
    return (
        partial_stats.withColumn("_squares", sum_of_squares)
        .groupBy(*keys)
        .agg(
            (weighted_sum / total_count).alias(mean),
            F.max(greatest).alias(greatest),
            F.min(least).alias(least),
            F.when(all_equal, 0.0)
            .otherwise(F.sqrt(F.sum("_squares") / total_count))
            .alias(stddev),
            total_count.alias(count),
            *extra_aggs,
        )
    )
