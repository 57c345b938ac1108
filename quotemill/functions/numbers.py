"""Guards against NaN and infinity in unvalidated numeric columns.

Spark orders NaN above every number, so a plain ``price > 0`` is true for NaN. Every threshold
check in the library uses one of these guards.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < math.inf


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is finite and positive. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def finite_or(value: ColumnOrName, default: Column | float) -> Column:
    """Return the value if it is finite, otherwise ``default``."""
    return finite_or_null(value).otherwise(default)


def nonzero_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and non-zero, otherwise null. Feeds send 0 for "unknown"."""
    value = as_column(value)
    return F.when(is_finite(value) & (value != 0), value)


def percent_change(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the percentage change from ``start`` to ``end``, or null if ``start`` is 0."""
    start, end = as_column(start), as_column(end)
    return F.try_divide(100 * (end - start), start)
