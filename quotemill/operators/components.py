"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Long paths contract
in a logarithmic number of iterations, and the edge count never grows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.skew import is_skewed, salted_join, with_group_aggregate
from quotemill.session import materialise_to_parquet


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no row.

    High-degree nodes are salted, so it is safe for one component to contain most of the nodes.
    """
    edges = materialise_to_parquet(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        # Large-star leaves the node column unchanged, so check skew on the materialised edges.
        edges = materialise_to_parquet(
            _small_star_step(_large_star_step(edges), is_skewed(edges, ["node"]))
        )
    return edges


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    min_neighbours = materialise_to_parquet(
        min_neighbours.withColumnRenamed("node", "root")
    )
    return salted_join(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star_step(edges: DataFrame, skewed: bool) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    if skewed:
        edges = with_group_aggregate(
            materialise_to_parquet(edges), "least", F.min("root"), ["node"]
        )
    else:
        edges = edges.withColumn(
            "least", F.min("root").over(Window.partitionBy("node"))
        )
    return edges.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (node, hangs)")
        .groupBy("node")
        .agg((F.bool_or("hangs") & (F.count("*") > 1)).alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
