"""Parsing and validation of timestamp fields in payloads.

Producers are expected to send epoch milliseconds, but also send seconds, microseconds, 0 and
strings. The serving store accepts only the expected format, while the analytics history repairs
timestamps where possible.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.columns import first_matching_label
from quotemill.functions.payloads import PayloadField

# Epoch seconds at the start of year 1 (inclusive) and of year 10000 (exclusive).
MIN_EPOCH_SECONDS = -62_135_596_800
END_EPOCH_SECONDS = 253_402_300_800
# Values above this threshold are interpreted as milliseconds, all others as seconds.
EPOCH_MS_THRESHOLD = 1e12


def is_unset(field: PayloadField) -> Column:
    """Check whether the timestamp field is absent, null or the number 0."""
    return field.text.isNull() | (field.is_bare_number & (field.number == 0))


def truncate_epoch_ms(field: PayloadField) -> Column:
    """Truncate a numeric timestamp towards zero, without validating its range."""
    return F.when(field.number < 0, -field.floored(-1)).otherwise(field.floored())


def parse_strict_epoch_ms(field: PayloadField, default: Column) -> Column:
    """Parse unquoted epoch milliseconds in the years 1 to 9999.

    Return ``default`` if the key is absent and null if the value is invalid.
    """
    is_valid = field.is_bare_number & _is_in_timestamp_range(field, per_second=1000)
    return F.when(field.absent, default).when(
        is_valid, F.timestamp_micros(field.floored(1000))
    )


def parse_epoch_timestamp(field: PayloadField) -> Column:
    """Parse unquoted epoch seconds or milliseconds in the years 1 to 9999.

    The result is floored to milliseconds, or null if the value is invalid.
    """
    millis = F.when(_is_epoch_ms(field), field.floored()).when(
        _is_in_timestamp_range(field, per_second=1), field.floored(1000)
    )
    return F.when(field.is_bare_number, F.timestamp_millis(millis))


def resolve_event_time(*fields: PayloadField) -> Column:
    """Parse the first field that is set. Use the arrival time if it is invalid or none is set."""
    event_time = F.lit(None)
    for field in reversed(fields):
        event_time = F.when(is_unset(field), event_time).otherwise(
            parse_epoch_timestamp(field)
        )
    return F.coalesce(event_time, "arrived_at")


def classify_timestamp(field: PayloadField) -> Column:
    """Return a label describing how :func:`resolve_event_time` interprets the field."""
    conditions = {
        "missing": is_unset(field),
        "not_number": ~field.is_bare_number,
        "milliseconds": _is_epoch_ms(field),
        "seconds": _is_in_timestamp_range(field, per_second=1),
    }
    return first_matching_label(conditions).otherwise("out_of_range")


def _is_epoch_ms(field: PayloadField) -> Column:
    return (field.number > EPOCH_MS_THRESHOLD) & _is_in_timestamp_range(
        field, per_second=1000
    )


def _is_in_timestamp_range(field: PayloadField, per_second: int) -> Column:
    start = MIN_EPOCH_SECONDS * per_second
    end = END_EPOCH_SECONDS * per_second
    return (field.number >= start) & (field.number < end)
