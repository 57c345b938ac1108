"""Data quality checks for constraint violations, duplicate quotes and dataset freshness."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.columns import all_matching_labels
from quotemill.functions.numbers import finite_or_null, is_finite
from quotemill.functions.times import utc_date
from quotemill.operators.feeds import TICK_VALUE_COLUMNS
from quotemill.operators.quotes import PRICE_KEY, TICK_ORDER, filter_finite_price_ticks
from quotemill.operators.serving_rows import MAX_SOURCE_LENGTH, MAX_SYMBOL_LENGTH
from quotemill.operators.skew import (
    BLOCK_COLUMN,
    is_skewed,
    with_blocks,
    with_group_aggregate,
)

# Limits of the price table's decimal columns when rounding half away from zero: the smallest price
# that stays positive, and the smallest amount and percentage that overflow.
MIN_VALID_PRICE = 0.000000005
AMOUNT_OVERFLOW = 1e12
PERCENT_OVERFLOW = 999_999.99995


def price_rules() -> dict[str, Column]:
    """Return the price table's row constraints as conditions that are true for violating ticks."""
    max_amount = F.greatest(
        *[F.abs(finite_or_null(name)) for name in ("price", "volume", "high", "low")]
    )
    abs_change_pct = F.abs(finite_or_null("price_change"))
    return {
        "symbol_null": F.isnull("symbol"),
        "symbol_length": F.length("symbol") > MAX_SYMBOL_LENGTH,
        "source_length": F.length("source") > MAX_SOURCE_LENGTH,
        "price_null": F.isnull("price"),
        "price_not_positive": finite_or_null("price") < MIN_VALID_PRICE,
        "volume_negative": finite_or_null("volume") < 0,
        "not_finite": ~reduce(operator.and_, map(is_finite, TICK_VALUE_COLUMNS)),
        "overflow": (max_amount >= AMOUNT_OVERFLOW)
        | (abs_change_pct >= PERCENT_OVERFLOW),
    }


def validate(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows. Invalid rows list their ``broken_rules``."""
    is_invalid = F.coalesce(reduce(operator.or_, rules.values()), F.lit(False))
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "broken_rules", all_matching_labels(rules)
    )


def find_constraint_violations(ticks: DataFrame) -> DataFrame:
    """Return one row per tick and violated price table constraint, including key uniqueness."""
    _, invalid_ticks = validate(ticks, price_rules())
    tick_keys = ticks.filter(F.isnotnull("symbol")).select("tick_id", *PRICE_KEY)
    with_first_id = with_group_aggregate(
        tick_keys, "first_id", F.min("tick_id"), PRICE_KEY
    )
    duplicates = with_first_id.filter("tick_id > first_id")
    return invalid_ticks.select(
        "tick_id", F.explode("broken_rules").alias("rule_name"), "symbol"
    ).union(duplicates.select("tick_id", F.lit("duplicate_key"), "symbol"))


def reconcile_stores(ticks: DataFrame) -> DataFrame:
    """Reconcile the quotes appended to the history with the keyed table, per symbol and day.

    Each quote counts as ``refused`` (non-positive price), ``keyed`` (first for its key), ``resent``
    (same price as the key's previous quote) or ``corrected`` (different price).
    """
    # A run is a sequence of consecutive quotes with the same key. Start with one run per quote.
    runs = filter_finite_price_ticks(ticks).selectExpr(
        *PRICE_KEY,
        "price > 0 AS usable",
        "tick_id",
        "price AS first_price",
        "price AS last_price",
        "1L AS quotes",
        "0L AS corrected",
    )
    if is_skewed(runs, PRICE_KEY):
        runs = _merge_runs_per_block(with_blocks(runs, TICK_ORDER))
    return (
        _with_price_change_flag(runs)
        .groupBy("symbol", utc_date("event_time").alias("event_date"))
        .agg(
            F.expr("sum(quotes) AS appended"),
            F.expr("sum(if(usable, 0, quotes)) AS refused"),
            F.expr("count_if(usable AND changed IS NULL) AS keyed"),
            F.expr(
                "sum(if(usable, corrected, 0)) + count_if(usable AND changed) AS corrected"
            ),
        )
        .withColumn("resent", F.expr("appended - refused - keyed - corrected"))
        .select(
            "symbol",
            "event_date",
            "appended",
            "refused",
            "keyed",
            "resent",
            "corrected",
        )
    )


def profile_dataset(df: DataFrame, time_col: str) -> DataFrame:
    """Return one row with the row count, latest ``time_col`` and latest arrival (null if absent)."""

    def max_timestamp(name: str) -> Column:
        return F.max(name if name in df.columns else F.lit(None)).cast("timestamp")

    return df.agg(
        F.count("*").alias("row_count"),
        max_timestamp(time_col).alias("newest_time"),
        max_timestamp("arrived_at").alias("newest_arrival"),
    )


def _with_price_change_flag(runs: DataFrame, *extra_keys: str) -> DataFrame:
    """Add ``changed``: whether the price changed since the key's previous run, or null if none."""
    key_window = Window.partitionBy(*PRICE_KEY, "usable", *extra_keys).orderBy(
        "tick_id"
    )
    return runs.withColumn(
        "changed", F.col("first_price") != F.lag("last_price").over(key_window)
    )


def _merge_runs_per_block(runs: DataFrame) -> DataFrame:
    """Pre-aggregate each key's runs within each block, reducing skewed keys to a few rows."""
    return (
        _with_price_change_flag(runs, BLOCK_COLUMN)
        .groupBy(*PRICE_KEY, "usable", BLOCK_COLUMN)
        .agg(
            F.min("tick_id").alias("tick_id"),
            F.min_by("first_price", "tick_id").alias("first_price"),
            F.max_by("last_price", "tick_id").alias("last_price"),
            F.sum("quotes").alias("quotes"),
            (F.sum("corrected") + F.count_if("changed")).alias("corrected"),
        )
    )
