"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.columns import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Represents any timestamp as epoch milliseconds without loss of precision.
EPOCH_MS_TYPE = "decimal(19,3)"

TimestampLike = Column | datetime


def bucket_index(time: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket containing ``time``."""
    return floor_divide(F.unix_micros(time), seconds * MICROS_PER_SECOND)


def floor_time(time: ColumnOrName, seconds: int | Column) -> Column:
    """Return the start of the epoch-aligned bucket containing ``time``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def add_seconds(time: ColumnOrName, seconds: float) -> Column:
    """Add ``seconds``, which may be negative, to ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + round(seconds * MICROS_PER_SECOND))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start``, floored to whole milliseconds."""
    return floor_divide(micros_between(start, end), 1000)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC calendar date of ``time``."""
    return F.date_from_unix_date(bucket_index(time, DAY).cast("int"))


def month_number(time: ColumnOrName) -> Column:
    """Return the UTC year and month as a ``yyyyMM`` integer, e.g. 202503."""
    date = utc_date(time)
    return F.year(date) * 100 + F.month(date)


def day_of_month(time: ColumnOrName) -> Column:
    """Return the UTC day of the month, starting at 1."""
    return F.dayofmonth(utc_date(time))


def format_hour_minute(time: ColumnOrName) -> Column:
    """Format ``time`` as ``HH:mm`` in UTC, e.g. ``07:05``."""
    return F.substring(
        F.substring_index(_to_utc_string(floor_time(time, 1)), " ", -1), 1, 5
    )


def format_iso_time(time: ColumnOrName) -> Column:
    """Format ``time`` as ISO-8601 in UTC with six fractional digits, omitted for whole seconds."""
    micros = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND))
    fraction_suffix = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        F.replace(_to_utc_string(floor_time(time, 1)), F.lit(" "), F.lit("T")),
        F.when(micros > 0, fraction_suffix).otherwise(""),
        F.lit("+00:00"),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset; null for invalid input."""
    date = r"^\d{4}-\d\d-\d\d"
    time = r"[T ]\d\d:\d\d"
    seconds = r"(:\d\d(\.\d+)?)"
    offset = r"(Z|[+-]\d\d(:?\d\d)?)"
    normalised = (
        F.when(text.rlike(rf"{date}{time}{seconds}{offset}\z"), text)
        .when(text.rlike(rf"{date}{time}{seconds}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(rf"{date}{time}{offset}\z"), F.overlay(text, F.lit(":00"), 17, 0)
        )
        .when(text.rlike(rf"{date}{time}\z"), F.concat(text, F.lit(":00Z")))
        .when(text.rlike(rf"{date}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalised.try_cast("timestamp")


def to_epoch_ms(time: ColumnOrName) -> Column:
    """Convert to epoch milliseconds for JSON output, fractional only for sub-millisecond times."""
    millis = F.unix_micros(time).cast("decimal(19,0)") * F.expr("0.001BD")
    return millis.cast("variant")


def from_epoch_ms(millis: Column) -> Column:
    """Convert exact (integer or decimal) epoch milliseconds to a timestamp."""
    return F.timestamp_micros(F.floor(millis * 1000).cast("bigint"))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide an integer column by ``divisor`` and round down, without risk of overflow."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def _to_utc_string(time: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")
