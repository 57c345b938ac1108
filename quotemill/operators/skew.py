"""Mitigate data skew when one symbol, source or timestamp accounts for a large share of the rows.

There are two strategies. When order does not matter, a skewed key is *salted* to distribute its
rows across several tasks. When it does, the sort order is split into *blocks* of roughly equal
size, which :mod:`quotemill.operators.scans` builds on.

Both start with one pass over the key columns to collect statistics whose size depends only on
``spark.sql.shuffle.partitions``. These statistics affect partitioning only, never the results.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from quotemill.session import get_skew_threshold_rows, get_shuffle_partitions

BLOCK_COLUMN = "_block"
# Number of slots per shuffle partition used to measure the row distribution.
SLOTS_PER_PARTITION = 4
# A key is skewed when its slot exceeds this multiple of the mean slot size.
SKEW_FACTOR = 2

# Doubles represent integers exactly up to this limit.
_EXACT_DOUBLE_LIMIT = 2**53


def is_skewed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether grouping by ``keys`` would give one task far more rows than average."""
    return bool(_find_skewed_slots(df, keys))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` with ``lookup_df``, salting skewed join keys.

    The lookup table can be any size but should have few rows per key.
    """
    return _join_with_salts(df, lookup_df, keys, _find_skewed_slots(df, keys), how)


def with_group_aggregate(
    df: DataFrame, name: str, aggregate: Column, keys: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with ``aggregate`` computed per group. ``keys`` must not be null.

    Uses a window, which takes one shuffle. If a key is skewed, aggregates and joins back instead.
    """
    if skewed_slots := _find_skewed_slots(df, keys):
        return _join_with_salts(
            df, df.groupBy(*keys).agg(aggregate.alias(name)), keys, skewed_slots
        )
    return df.withColumn(name, aggregate.over(Window.partitionBy(*keys)))


def with_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add :data:`BLOCK_COLUMN`, an ID that is non-decreasing in ``order`` and splits rows evenly.

    ``order`` is a numeric or timestamp column and, optionally, a numeric tie-breaker; neither may
    be null. Split points are approximate quantiles. A single value that would fill several blocks,
    such as one timestamp on a third of the rows, is split further by the tie-breaker.
    """
    splits = _compute_quantile_splits(df, order[0])
    skewed_values = _find_repeated_splits(splits)
    upper_bounds = [math.nextafter(value, math.inf) for value in skewed_values]
    bucketed_df = _bucketize(df, order[0], splits + upper_bounds, "_major")
    block_id = F.col("_major")
    if skewed_values and len(order) > 1:
        is_skewed_value = _as_double(df, order[0]).isin(skewed_values)
        secondary_splits = _compute_quantile_splits(
            df.filter(is_skewed_value), order[1]
        )
        bucketed_df = _bucketize(bucketed_df, order[1], secondary_splits, "_minor")
        block_id = block_id * _slot_count(df) + F.when(
            is_skewed_value, F.col("_minor")
        ).otherwise(0)
    return bucketed_df.select(*df.columns, block_id.cast("bigint").alias(BLOCK_COLUMN))


def _slot_count(df: DataFrame) -> int:
    return SLOTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _hash_slot(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.pmod(F.hash(*keys), F.lit(_slot_count(df)))


def _find_skewed_slots(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each skewed hash slot to its size as a multiple of the mean slot size, rounded up.

    Counting per slot rather than per key keeps the shuffle small regardless of key cardinality.
    """
    slot_sizes = dict(df.groupBy(_hash_slot(df, keys)).count().collect())
    mean_size = sum(slot_sizes.values()) / _slot_count(df)
    threshold = max(SKEW_FACTOR * mean_size, get_skew_threshold_rows(df.sparkSession))
    return {
        slot: math.ceil(size / mean_size)
        for slot, size in slot_sizes.items()
        if size > threshold
    }


def _join_with_salts(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    skewed_slots: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join on salted keys, giving each skewed slot one salt per multiple of the mean slot size.

    Replication therefore grows the lookup table to at most about twice its size.
    """
    if not skewed_slots:
        return df.join(lookup_df, list(keys), how)
    salts_by_slot = F.map_from_arrays(
        F.lit(list(skewed_slots)), F.lit(list(skewed_slots.values()))
    )
    num_salts = F.coalesce(
        F.try_element_at(salts_by_slot, _hash_slot(df, keys)), F.lit(1)
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _as_double(df: DataFrame, column: str) -> Column:
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    return (F.unix_micros(column) if is_timestamp else F.col(column)).cast("double")


def _compute_quantile_splits(df: DataFrame, column: str) -> list[float]:
    num_blocks = _slot_count(df)
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    values_df = df.select(_as_double(df, column).alias(column))
    return values_df.approxQuantile(column, probabilities, 0.25 / num_blocks)


def _find_repeated_splits(splits: Sequence[float]) -> list[float]:
    repeated = [split for split, count in Counter(splits).items() if count > 1]
    return [split for split in repeated if abs(split) < _EXACT_DOUBLE_LIMIT]


def _bucketize(
    df: DataFrame, input_column: str, inner_splits: Sequence[float], output_column: str
) -> DataFrame:
    # Bucketizer requires at least one inner split, and an empty input produces none.
    splits = [-math.inf, *sorted(set(inner_splits) or {0.0}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_place", outputCol=output_column)
    return bucketizer.transform(df.withColumn("_place", _as_double(df, input_column)))
