"""Last-row and top-N selection, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.columns import ColumnOrName
from quotemill.operators.scans import with_global_running_total
from quotemill.session import get_shuffle_partitions


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order_by`` for each combination of ``keys``, with all columns."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *value_cols)).alias("_last"))
        .select(*keys, "_last.*")
        .select(*df.columns)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's ``limit`` largest rows by ``order_by``, ranked from 1 in ``rank_col``.

    Spark reduces each input partition to ``limit`` rows per group, but with very many partitions
    a skewed group can still overload one task. Rows are therefore salted by partition ID and ranked
    in two stages: first per group and salt, then per group.
    """
    salt = F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    descending_order = [F.desc(name) for name in order_by]
    df = df.withColumn("_heat", salt)
    for partition_cols in ([*keys, "_heat"], keys):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*descending_order)
        )
        df = df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)
    return df.drop("_heat")


def top_overall(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
    ascending: bool = False,
) -> DataFrame:
    """Return the ``limit`` largest rows (smallest if ``ascending``), ranked from 1 in ``rank_col``."""
    top_rows = (
        df.select(F.struct(*order_by).alias("_order"), F.struct("*").alias("_row"))
        .orderBy("_order", ascending=ascending)
        .limit(limit)
        .agg(
            F.sort_array(F.collect_list(F.struct("_order", "_row")), ascending).alias(
                "_best"
            )
        )
    )
    return top_rows.select(F.posexplode("_best._row")).select(
        (F.col("pos") + 1).alias(rank_col), "col.*"
    )


def rank_alphabetically(df: DataFrame, text_col: str, rank_col: str) -> DataFrame:
    """Rank all rows from 1 in code point order of ``text_col``, whose values must be unique."""
    ranked = with_global_running_total(df, rank_col, F.lit(1), text_col)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
