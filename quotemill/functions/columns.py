"""General helpers for building column expressions and aligning schemas."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none matches."""
    case_expr = None
    for label, condition in conditions.items():
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return case_expr


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all matching conditions."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
