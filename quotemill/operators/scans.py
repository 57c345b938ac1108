"""Order-dependent aggregates that stay parallel under key skew.

``Window.partitionBy("symbol").orderBy("event_time")`` processes a symbol's whole history in one
task. These operators split the sort order into blocks of roughly equal size, aggregate within each
block, and propagate one prefix row per key between blocks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.columns import ColumnOrName
from quotemill.functions.times import floor_divide
from quotemill.operators.skew import BLOCK_COLUMN, is_skewed, with_blocks
from quotemill.session import checkpoint_dataframe

_POSITION_COLUMNS = ("before", "after", "rows_after")
# Chunks in with_neighbours are this multiple of the largest offset, so few rows are replicated.
_CHUNK_SIZE_FACTOR = 100
# Weights decay by at most 1e-100 per compute_decayed_sums segment; doubles underflow at 1e-324.
_RESCALE_EXPONENT = 100
_UNDERFLOW_EXPONENT = 324


def with_row_positions(
    df: DataFrame,
    condition: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    skewed: bool | None = None,
) -> DataFrame:
    """Add each row's position within its key group. Keys must not be null.

    ``before`` and ``after`` count the preceding and following rows that match ``condition``.
    ``rows_after`` counts all following rows.

    If any key is skewed, rows are numbered per block, and only the few keys that span blocks need
    offsets from their other blocks. Pass ``skewed``, if known, to skip the skew detection pass.
    """
    df = df.withColumns({"_counted": condition.cast("bigint"), "_rows": F.lit(1)})
    if not (is_skewed(df, keys) if skewed is None else skewed):
        return _with_position_counts(df, keys, order)
    df = with_blocks(df, order)
    block_keys = [*keys, BLOCK_COLUMN]
    block_counts = df.groupBy(*block_keys).agg(
        *[F.sum(name).alias(name) for name in ("_counted", "_rows")]
    )
    block_offsets = (
        _with_position_counts(block_counts, keys, [BLOCK_COLUMN])
        .filter("before + rows_after > 0")
        .select(*block_keys, F.struct(*_POSITION_COLUMNS).alias("_elsewhere"))
    )
    return (
        _with_position_counts(df, block_keys, order)
        .join(block_offsets, block_keys, "left")
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(f"_elsewhere.{name}")
                for name in _POSITION_COLUMNS
            }
        )
        .drop(BLOCK_COLUMN, "_elsewhere")
    )


def with_running_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    inclusive: bool = True,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with the running aggregate of ``value`` per key, sorted by ``order``.

    ``agg_func`` is ``F.max``, ``F.min`` or ``F.sum``. The current row is excluded unless
    ``inclusive`` is true.

    Assigning blocks and aggregating them each take one pass over the data. To skip both, pass a
    ``df`` that already has the block column, which is preserved, along with ``totals``: one or
    more partial aggregates of ``name`` per key and block.
    """
    return _with_running_aggregates(
        df.withColumn(name, value), [name], agg_func, keys, order, inclusive, totals
    )


def with_neighbours(
    df: DataFrame,
    name: str,
    value: Column | Sequence[str],
    preceding: int,
    following: int,
    keys: Sequence[str],
    order: Sequence[str],
    block_counts: DataFrame | None = None,
) -> DataFrame:
    """Add array column ``name`` by collecting ``value`` over a sliding window per key.

    The window spans ``preceding`` rows before the current row to ``following`` rows after it.
    Nulls are skipped. If ``value`` lists column names, each gets an array, ``<name>_<column>``.

    Each key's rows are numbered and split into chunks, with boundary rows replicated to the
    adjacent chunk. ``df`` is read only once if it has the block column and ``block_counts``
    provides one or more partial ``count`` values per key and block.
    """
    columns_to_collect = (
        {name: value}
        if isinstance(value, Column)
        else {f"{name}_{col}": col for col in value}
    )
    totals = (
        None
        if block_counts is None
        else block_counts.withColumnRenamed("count", "_row_no")
    )
    row_number = F.col("_row_no")
    chunk_size = _CHUNK_SIZE_FACTOR * max(preceding, following, 1)
    first_chunk, own_chunk, last_chunk = (
        floor_divide(row_number + offset, chunk_size)
        for offset in (-following, 0, preceding)
    )
    sliding_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(row_number)
        .rowsBetween(-preceding, following)
    )
    return (
        with_running_aggregate(
            df, "_row_no", F.sum, F.lit(1), keys=keys, order=order, totals=totals
        )
        .withColumn("_chunk", F.explode(F.sequence(first_chunk, last_chunk)))
        .withColumns(
            {
                target: F.collect_list(col).over(sliding_window)
                for target, col in columns_to_collect.items()
            }
        )
        .filter(F.col("_chunk") == own_chunk)
        .drop("_row_no", "_chunk")
    )


def with_global_running_total(
    df: DataFrame, name: str, value: Column, order: str
) -> DataFrame:
    """Add column ``name`` with the global running total of integer ``value``, sorted by ``order``.

    Blocks are range partitions, so ``order`` may be a string column. The checkpoint fixes the
    partition boundaries, and one total per partition is collected to the driver. Tied rows are
    accumulated one at a time.
    """
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(order).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy(BLOCK_COLUMN).agg(F.sum(value)).collect())
    preceding_totals = (totals.get(block, 0) for block in range(max(totals, default=0)))
    block_offset = F.get(
        F.lit(list(accumulate(preceding_totals, initial=0))), BLOCK_COLUMN
    )
    running_window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        name, block_offset + F.sum(value).over(running_window)
    ).drop(BLOCK_COLUMN)


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    name: str,
    value: Column,
    *,
    key: str,
    probe_time: Column,
    fact_time: Column,
) -> DataFrame:
    """Add ``name`` to each probe: the maximum ``value`` of its key's facts at or before its time.

    To get the latest fact, pass a struct whose first field is the fact time. Both sides are
    unioned into one timeline, so a probe never matches more than one fact.
    """
    facts = facts.select(key, fact_time.alias("_at"), value.alias(name))
    return as_of_join_columns(
        probes, facts, key=key, probe_time=probe_time, fact_time="_at"
    )


def as_of_join_columns(
    probes: DataFrame,
    facts: DataFrame,
    *,
    key: str,
    probe_time: Column,
    fact_time: str,
    own: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply :func:`as_of_join` to every column of ``facts`` except key and time, in one pass.

    For a self-join, pass the probes' value expressions as ``own`` to avoid adding the rows to the
    timeline twice. ``probes`` must then have the block column, and ``facts`` must be the result of
    :func:`compute_block_maxima` on them.
    """
    facts = facts.withColumnRenamed(fact_time, "_at")
    if own:
        return _with_running_aggregates(
            probes,
            list(own),
            F.max,
            [key],
            [probe_time],
            inclusive=True,
            totals=facts,
            tied=own,
        )
    value_columns = [name for name in facts.columns if name not in (key, "_at")]
    # Facts sort before probes at equal times. Order within a side is arbitrary, so hash to spread ties.
    hash_offset = 2**32
    timeline = facts.withColumn(
        "_turn", F.hash(key, *value_columns) - hash_offset
    ).unionByName(
        probes.withColumns(
            {"_at": probe_time, "_turn": F.hash(*probes.columns) + hash_offset}
        ),
        allowMissingColumns=True,
    )
    matched_df = _with_running_aggregates(
        timeline, value_columns, F.max, [key], ["_at", "_turn"], inclusive=True
    )
    return matched_df.filter(F.col("_turn") > 0).select(*probes.columns, *value_columns)


def compute_block_maxima(
    df: DataFrame, values: Mapping[str, Column], *, key: str, time: Column
) -> DataFrame:
    """Return the maximum of each of ``values`` and the earliest ``time`` per key and block.

    The same result supports :func:`as_of_join_columns` in both directions; negate the times to
    reverse the direction.
    """
    return df.groupBy(key, BLOCK_COLUMN).agg(
        F.min(time).alias("time"),
        (F.min(time) == F.max(time)).alias("_is_instant"),
        *(F.max(value).alias(name) for name, value in values.items()),
    )


def compute_decayed_sums(
    df: DataFrame, decays: Mapping[str, float], *, key: str, position: str, step: str
) -> DataFrame:
    """Evaluate the recurrence ``total = decay * total + term`` per key without a sequential scan.

    ``position`` is the row number within a key; gaps count as zero terms. ``decays`` maps each term
    column to its decay factor. ``step`` labels runs of consecutive rows, and the result has the
    position and totals at the end of each run.

    Positions are split into segments. Every term is decayed to the end of its segment, which turns
    the recurrence into a running sum. Each segment's sum is then propagated to later segments
    until its weight underflows a double. No group exceeds one segment.
    """
    segment_length = max(1, int(_RESCALE_EXPONENT / -math.log10(min(decays.values()))))
    max_segment_offset = math.ceil(
        _UNDERFLOW_EXPONENT / -math.log10(max(decays.values())) / segment_length
    )
    segment = F.call_function("div", F.col(position), F.lit(segment_length))
    steps_left = segment_length - F.col(position) % segment_length
    weights = {name: F.pow(F.lit(decay), steps_left) for name, decay in decays.items()}

    partial_sums = df.groupBy(key, segment.alias("_lap"), step).agg(
        F.max(position).alias(position),
        *[F.sum(F.col(name) * weight).alias(name) for name, weight in weights.items()],
    )
    # Keep each partial sum in its segment and add it to later segments' prefix rows (null position).
    segment_offset = F.col("_ahead")
    prefixed_df = (
        partial_sums.withColumn(
            "_ahead", F.explode(F.sequence(F.lit(0), F.lit(max_segment_offset)))
        )
        .groupBy(
            key,
            (F.col("_lap") + segment_offset).alias("_lap"),
            *[
                F.when(segment_offset == 0, F.col(name)).alias(name)
                for name in (position, step)
            ],
        )
        .agg(
            *[
                F.sum(
                    F.col(name) * F.pow(F.lit(decay), segment_offset * segment_length)
                ).alias(name)
                for name, decay in decays.items()
            ]
        )
    )
    running_window = (
        Window.partitionBy(key, "_lap")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) / weight
        for name, weight in weights.items()
    }
    return (
        prefixed_df.withColumns(totals)
        .filter(F.col(position).isNotNull())
        .groupBy(key, step)
        .agg(
            F.max(position).alias(position),
            *[F.max_by(name, position).alias(name) for name in decays],
        )
    )


def compute_exact_median(
    histogram: DataFrame, key: str, value_column: str, count_column: str
) -> DataFrame:
    """Compute each key's exact ``median`` from a histogram of finite values and their counts.

    Spark's built-in ``median`` collects all distinct values of a key in one task. This uses block
    totals to locate the middle ranks and sorts only the one or two blocks that contain them.
    """
    histogram = with_blocks(
        histogram.select(key, value_column, count_column), [value_column]
    )
    key_window = Window.partitionBy(key)
    total = F.sum("_size").over(key_window)
    median_blocks = (
        histogram.groupBy(key, BLOCK_COLUMN)
        .agg(F.sum(count_column).alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(key_window.orderBy(BLOCK_COLUMN))
                - F.col("_size"),
                "_lower": F.shiftright(total + 1, 1),
                "_upper": F.shiftright(total, 1) + 1,
            }
        )
        .filter("_before < _upper AND _before + _size >= _lower")
    )
    cumulative_count = F.col("_before") + F.sum(count_column).over(
        Window.partitionBy(key, BLOCK_COLUMN).orderBy(value_column)
    )
    lower, upper = (
        F.min(F.when(F.col("_reached") >= F.col(rank), F.col(value_column)))
        for rank in ("_lower", "_upper")
    )
    return (
        histogram.join(median_blocks, [key, BLOCK_COLUMN])
        .withColumn("_reached", cumulative_count)
        .groupBy(key)
        .agg(((lower + upper) / 2).alias("median"))
    )


def _with_running_aggregates(
    df: DataFrame,
    value_columns: Sequence[str],
    agg_func: Callable[[str], Column],
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    inclusive: bool,
    totals: DataFrame | None = None,
    tied: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute running aggregates of ``value_columns``, or of the ``tied`` expressions if given.

    With ``tied``, rows that are equal on ``order`` get the same result.
    """
    if totals is None:
        df = with_blocks(df, order)
        totals = df.groupBy(*keys, BLOCK_COLUMN).agg(
            *(agg_func(name).alias(name) for name in value_columns)
        )
        return _with_running_aggregates(
            df, value_columns, agg_func, keys, order, inclusive, totals
        ).drop(BLOCK_COLUMN)
    # A prefix row has null order columns, so it sorts first in its block.
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    if tied:
        df = _with_tied_block_prefixes(df, totals, tied, keys, order)
        running_window = block_window.rangeBetween(Window.unboundedPreceding, 0)
    else:
        df = _with_block_prefixes(df, totals, value_columns, agg_func, keys)
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
    return (
        df.withColumns(
            {name: agg_func(name).over(running_window) for name in value_columns}
        )
        .filter(F.col("_is_carry").isNull())
        .drop("_is_carry")
    )


def _with_block_prefixes(
    df: DataFrame,
    totals: DataFrame,
    value_columns: Sequence[str],
    agg_func: Callable[[str], Column],
    keys: Sequence[str],
) -> DataFrame:
    """Add one prefix row per key and block with the aggregate of all earlier blocks.

    A block may have several partial totals. The first is used, as only earlier blocks precede it.
    """
    key_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    prefixes = (
        totals.withColumns(
            {name: agg_func(name).over(preceding_window) for name in value_columns}
        )
        .withColumn(
            "_is_carry",
            ~F.lag(BLOCK_COLUMN).over(key_window).eqNullSafe(F.col(BLOCK_COLUMN)),
        )
        .filter("_is_carry")
    )
    return df.unionByName(prefixes, allowMissingColumns=True)


def _with_tied_block_prefixes(
    df: DataFrame,
    block_maxima: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add prefix rows that account for timestamp ties across blocks.

    Blocks that share a skewed timestamp contain no other times, so each prefix covers all of them.
    """
    time_window = Window.partitionBy(*keys).orderBy("_at")
    preceding_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    inclusive_window = time_window.rangeBetween(Window.unboundedPreceding, 0)

    def prefix_max(name: str) -> Column:
        tied_max = F.when(F.col("_is_instant"), F.max(name).over(inclusive_window))
        return tied_max.otherwise(F.max(name).over(preceding_window)).alias(name)

    def prefix_or_row_value(name: str) -> Column:
        return F.when(F.col("_is_carry"), F.col(name)).otherwise(values[name])

    prefixes = block_maxima.select(
        *keys, BLOCK_COLUMN, *map(prefix_max, values), F.lit(True).alias("_is_carry")
    )
    # Row values derive from existing columns, so compute them after the shuffle and sort.
    return (
        df.unionByName(prefixes, allowMissingColumns=True)
        .repartition(*keys, BLOCK_COLUMN)
        .sortWithinPartitions(*keys, BLOCK_COLUMN, *order)
        .withColumns({name: prefix_or_row_value(name) for name in values})
    )


def _with_position_counts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    match_count = F.sum("_counted")
    row_count = F.sum("_rows")
    positions = {
        "before": match_count.over(running_window) - F.col("_counted"),
        "after": match_count.over(full_window) - match_count.over(running_window),
        "rows_after": row_count.over(full_window) - row_count.over(running_window),
    }
    return df.withColumns(positions).drop("_counted", "_rows")
