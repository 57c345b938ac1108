"""Pairwise correlation of symbol returns.

An exact result must compare every pair of symbols, but does not need a self-join. Ticks are first
reduced to one series of hourly returns per symbol. Symbols are then hashed into groups, and each
task compares two groups (one *tile* of the correlation matrix) and emits only qualifying pairs.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.times import HOUR, bucket_index
from quotemill.operators.components import find_connected_components
from quotemill.operators.quotes import get_closing_ticks
from quotemill.session import checkpoint_dataframe, get_shuffle_partitions

MIN_SHARED_HOURS = 12
MIN_EDGE_CORRELATION = 0.7
SYMBOLS_PER_GROUP = 128

_PAIR_SCHEMA = (
    "symbol_a string, symbol_b string, shared_hours bigint, correlation double"
)


def build_return_series(ticks: DataFrame) -> DataFrame:
    """Collect log ``returns`` between consecutive clock hours into one row per priced symbol.

    A row grows by at most one value per hour. The result is checkpointed because it is small and
    is read several times.
    """
    by_hour = Window.partitionBy("symbol").orderBy("hour")
    is_consecutive = F.lag("hour").over(by_hour) == F.col("hour") - 1
    log_return = F.log(F.col("close_price") / F.lag("close_price").over(by_hour))
    return checkpoint_dataframe(
        get_closing_ticks(ticks, HOUR)
        .withColumn("hour", bucket_index("period_start", HOUR))
        .withColumn(
            "step", F.when(is_consecutive, F.struct("hour", log_return.alias("value")))
        )
        .groupBy("symbol")
        .agg(F.collect_list("step").alias("returns"))
    )


def compute_correlations(
    series: DataFrame,
    min_correlation: float | None = None,
    min_hours: int = MIN_SHARED_HOURS,
    symbols_per_group: int = SYMBOLS_PER_GROUP,
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair's returns over their shared hours.

    Pairs must share at least ``min_hours`` hours and meet ``min_correlation``, if given. The
    correlation is null when either symbol's returns are constant over those hours.
    """
    series = series.where(F.size("returns") >= min_hours)
    num_groups = max(1, math.ceil(series.count() / symbols_per_group))
    num_partitions = min(
        num_groups * (num_groups + 1) // 2, get_shuffle_partitions(series.sparkSession)
    )
    tiles = series.select(
        "symbol",
        F.col("returns.hour").alias("hours"),
        F.col("returns.value").alias("values"),
        F.pmod(F.hash("symbol"), F.lit(num_groups)).alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1))).alias("partner"),
    ).withColumns(
        {"row": F.least("group", "partner"), "column": F.greatest("group", "partner")}
    )
    return (
        tiles.repartition(num_partitions, "row", "column")
        .groupBy("row", "column")
        .applyInArrow(_make_tile_correlator(min_hours, min_correlation), _PAIR_SCHEMA)
    )


def find_correlated_groups(
    series: DataFrame, min_correlation: float = MIN_EDGE_CORRELATION
) -> DataFrame:
    """Assign each symbol to its connected component in the graph of strongly correlated pairs."""
    edges = checkpoint_dataframe(
        compute_correlations(series, min_correlation).select("symbol_a", "symbol_b")
    )
    roots = find_connected_components(edges, "symbol_a", "symbol_b").withColumnRenamed(
        "node", "symbol"
    )
    degrees = (
        edges.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("links"))
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_symbol")).agg(
        F.count("*").alias("others")
    )
    return (
        series.join(roots, "symbol", "left")
        .select("symbol", F.coalesce("root", "symbol").alias("group_symbol"))
        .join(degrees, "symbol", "left")
        .join(non_root_counts, "group_symbol", "left")
        .select(
            "symbol",
            "group_symbol",
            (F.zeroifnull("others") + 1).alias("group_size"),
            F.zeroifnull("links").alias("links"),
        )
    )


def _make_tile_correlator(min_hours: int, min_correlation: float | None) -> Callable:
    """Build the ``applyInArrow`` function that computes the correlations for one tile.

    The closure is pickled by value, so executors do not need this package installed.
    """

    def mean_centre(values: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Subtract each row's mean over the shared hours; constant rows become exactly zero."""
        row_min = np.where(overlap, values, np.inf).min(axis=1, keepdims=True)
        offsets = np.where(overlap, values - row_min, 0.0)
        means = offsets.sum(axis=1, keepdims=True) / overlap.sum(axis=1, keepdims=True)
        return np.where(overlap, offsets - means, 0.0)

    def correlate_tile(key, tile):
        tile = tile.sort_by("symbol").combine_chunks()
        hours = tile["hours"].chunk(0)
        distinct_hours, columns = np.unique(
            hours.flatten().to_numpy(), return_inverse=True
        )
        returns = np.full((len(tile), len(distinct_hours)), np.nan)
        rows = hours.value_parent_indices().to_numpy()
        returns[rows, columns] = (
            tile["values"].chunk(0).flatten().to_numpy(zero_copy_only=False)
        )
        has_return = np.isfinite(returns)

        shared_hours = (has_return.astype(float) @ has_return.T).astype(np.int64)
        group = tile["group"].to_numpy()
        in_this_tile = (key[0] == key[1]) | (group[:, None] != group[None, :])
        pair_mask = np.triu(in_this_tile & (shared_hours >= min_hours), 1)
        correlation = np.full(pair_mask.shape, np.nan)
        for index_a in np.flatnonzero(pair_mask.any(axis=1)):
            mask_b = pair_mask[index_a]
            overlap = has_return[index_a] & has_return[mask_b]
            a = mean_centre(returns[index_a], overlap)
            b = mean_centre(returns[mask_b], overlap)
            scale = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
            correlation[index_a, mask_b] = (a * b).sum(axis=1) / np.where(
                scale > 0, scale, np.nan
            )
        if min_correlation is not None:
            pair_mask &= correlation >= min_correlation
        indices_a, indices_b = np.nonzero(pair_mask)
        return pa.table(
            {
                "symbol_a": tile["symbol"].take(indices_a),
                "symbol_b": tile["symbol"].take(indices_b),
                "shared_hours": shared_hours[pair_mask],
                "correlation": pa.array(
                    correlation[pair_mask].clip(-1, 1), from_pandas=True
                ),
            }
        )

    return correlate_tile
