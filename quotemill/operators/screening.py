"""Detect price outliers and stuck feeds, which pass every constraint but distort the signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.columns import first_matching_label, union_by_name
from quotemill.functions.numbers import is_positive, percent_change
from quotemill.functions.symbols import has_symbol
from quotemill.functions.times import MICROS_PER_SECOND, MINUTE, micros_between
from quotemill.operators.quotes import TICK_ORDER, filter_usable_ticks
from quotemill.operators.scans import with_neighbours
from quotemill.operators.skew import BLOCK_COLUMN, with_blocks

VALID_VERDICT = "sound"
# Compare each price with up to this many ticks on either side, if enough are close in time.
NEIGHBOURS = 7
MAX_NEIGHBOUR_GAP_SECONDS = 30 * MINUTE
MIN_PRICES = 5
OUTLIER_THRESHOLD_PERCENT = 1.5
PERCENT_DECIMALS = 4
# A feed is stuck when a tick repeats the price and volume of this many preceding ticks.
STUCK_TICKS = 7


def screen_ticks(ticks: DataFrame) -> DataFrame:
    """Add a rolling ``median_price`` and a data quality ``verdict`` to every tick.

    The verdict is the first of ``unusable``, ``stray``, ``stuck`` and ``sound`` that applies.
    """
    # Both checks number the same ticks in the same order, so they share blocks and block counts.
    feed_keys = ["symbol", "source"]
    ticks_with_blocks = with_blocks(filter_usable_ticks(ticks), TICK_ORDER)
    block_counts = ticks_with_blocks.groupBy(*feed_keys, BLOCK_COLUMN).count()

    is_stuck = _is_unchanged("price", "earlier_price") & _is_unchanged(
        "volume", "earlier_volume"
    )
    flagged_ticks = with_neighbours(
        ticks_with_blocks,
        "earlier",
        ["price", "volume"],
        STUCK_TICKS,
        0,
        feed_keys,
        TICK_ORDER,
        block_counts,
    ).select(*ticks_with_blocks.columns, is_stuck.alias("is_stuck"))

    quote_columns = ["event_time", "price"]
    deviation_pct = F.round(
        F.abs(percent_change("median_price", "price")), PERCENT_DECIMALS
    )
    verdict = first_matching_label(
        {"stray": deviation_pct > OUTLIER_THRESHOLD_PERCENT, "stuck": F.col("is_stuck")}
    )
    usable_ticks = (
        with_neighbours(
            flagged_ticks,
            "around",
            quote_columns,
            NEIGHBOURS,
            NEIGHBOURS,
            ["symbol"],
            TICK_ORDER,
            block_counts,
        )
        .withColumn(
            "around",
            F.sort_array(_filter_nearby_prices("around_price", "around_event_time")),
        )
        .withColumn(
            "median_price",
            F.when(F.size("around") >= MIN_PRICES, _median_of_sorted("around")),
        )
        .select(
            *ticks.columns,
            "median_price",
            verdict.otherwise(VALID_VERDICT).alias("verdict")
        )
    )
    unusable_ticks = ticks.filter(
        ~(has_symbol() & is_positive("price")).eqNullSafe(True)
    )
    return union_by_name(
        [usable_ticks, unusable_ticks.withColumn("verdict", F.lit("unusable"))]
    )


def _is_unchanged(value_column: str, history_column: str) -> Column:
    """Check whether a value is constant over a tick and the preceding :data:`STUCK_TICKS` ticks.

    The ``history_column`` array excludes nulls.
    """
    all_equal = (F.size(history_column) > STUCK_TICKS) & (
        F.array_min(history_column) == F.array_max(history_column)
    )
    return F.when(F.isnull(value_column), F.size(history_column) == 0).otherwise(
        all_equal
    )


def _filter_nearby_prices(prices: str, times: str) -> Column:
    """Keep the ``prices`` whose ``times`` are close to the tick's event time.

    Prices without a timestamp come first in the input array.
    """
    null_time_count = F.size(prices) - F.size(times)

    def is_within_max_gap(_: Column, index: Column) -> Column:
        gap = micros_between(F.get(times, index - null_time_count), "event_time")
        return F.abs(gap) <= MAX_NEIGHBOUR_GAP_SECONDS * MICROS_PER_SECOND

    return F.filter(prices, is_within_max_gap)


def _median_of_sorted(array_column: str) -> Column:
    lower, upper = (
        F.get(array_column, F.shiftright(F.size(array_column) - offset, 1))
        for offset in (1, 0)
    )
    return (lower + upper) / 2
