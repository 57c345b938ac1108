"""Common tick filters and selections used by most jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_finite, is_positive
from quotemill.functions.symbols import has_symbol
from quotemill.functions.times import (
    HOUR,
    TimestampLike,
    day_of_month,
    floor_time,
    month_number,
    add_seconds,
    utc_date,
)
from quotemill.operators.ranking import last_per_group

# Order by event time, then by arrival, so that a correction sorts after the original tick.
TICK_ORDER = ("event_time", "tick_id")
# Ticks with the same key are versions of one quote. Time comes first because that sorts fastest.
PRICE_KEY = ("event_time", "symbol", "source")


def filter_finite_price_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a symbol and a finite price of any sign, for the analytics history."""
    return ticks.filter(has_symbol() & is_finite("price"))


def filter_usable_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a symbol and a finite, positive price, for the serving store."""
    return ticks.filter(has_symbol() & is_positive("price"))


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a symbol and a non-null price, for the signal windows."""
    return ticks.filter(has_symbol() & F.isnotnull("price"))


def extract_change_magnitudes(ticks: DataFrame) -> DataFrame:
    """Return ticks with a symbol and a finite 24-hour change, adding its magnitude as ``size``."""
    changes = ticks.filter(has_symbol() & is_finite("price_change"))
    return changes.withColumn("size", F.abs("price_change"))


def deduplicate_by_price_key(ticks: DataFrame) -> DataFrame:
    """Keep the last tick to arrive per symbol, time and source, so corrections take precedence."""
    return last_per_group(ticks, PRICE_KEY, ["tick_id"])


def get_closing_ticks(ticks: DataFrame, bucket_seconds: int) -> DataFrame:
    """Return each symbol's last usable tick per bucket, with ``period_start`` and ``close_price``."""
    bucketed_ticks = filter_usable_ticks(ticks).select(
        "symbol",
        floor_time("event_time", bucket_seconds).alias("period_start"),
        *TICK_ORDER,
        F.col("price").alias("close_price"),
    )
    return last_per_group(bucketed_ticks, ["period_start", "symbol"], TICK_ORDER)


def get_max_timestamp(df: DataFrame, time_col: str = "arrived_at") -> Column:
    """Return the maximum ``time_col`` as a literal (null if empty), for use as a reproducible "now".

    The value is computed eagerly so that filters using it are pushed down to the Parquet scan.
    """
    micros = df.agg(F.unix_micros(F.max(time_col))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def get_last_complete_day(df: DataFrame) -> date | None:
    """Return the day before the latest UTC arrival date, since that date may be incomplete."""
    return df.agg(F.date_sub(utc_date(F.max("arrived_at")), 1)).first()[0]


def hours_before(as_of: TimestampLike, hours: float) -> Column:
    """Return the timestamp ``hours`` before ``as_of``."""
    return add_seconds(F.lit(as_of), -hours * HOUR)


def filter_last_hours(
    df: DataFrame, as_of: TimestampLike, hours: float, time_col: str = "event_time"
) -> DataFrame:
    """Return rows with ``time_col`` at or after ``as_of`` minus ``hours``, with no upper bound.

    Partition pruning only applies to partition columns, so tables partitioned by the month or day
    of ``time_col`` also get the partition filter implied by the cutoff.
    """
    cutoff = hours_before(as_of, hours)
    if "day" in df.columns and "yyyymm" in df.columns:
        cutoff_day = month_number(cutoff) * 100 + day_of_month(cutoff)
        df = df.filter(
            F.col("yyyymm").cast("bigint") * 100 + F.col("day") >= cutoff_day
        )
    elif "yyyymm" in df.columns:
        df = df.filter(F.col("yyyymm") >= month_number(cutoff))
    return df.filter(F.col(time_col) >= cutoff)
