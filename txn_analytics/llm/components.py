"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from txn_analytics.operators.joins import look_up
from txn_analytics.runtime import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges between ``one`` and ``other``.

    Root nodes have no output row. Even a long chain converges in a logarithmic number of steps, none of which
    increases the edge count. Each step is materialized in the shared directory, and high-degree nodes are
    distributed across tasks to handle skew.
    """
    directed_df = pairs_df.filter("one != other").selectExpr(
        "greatest(one, other) as node", "least(one, other) as root"
    )
    edges_df = materialize(directed_df.distinct())
    while num_nodes := _count_nodes_if_unconverged(edges_df):
        min_neighbors_df = _min_neighbors(edges_df).withColumnRenamed("node", "root")
        large_star_df = look_up(
            edges_df, min_neighbors_df, "root", "node", num_nodes, "left"
        )
        edges_df = materialize(
            large_star_df.selectExpr("node", "coalesce(lowest, root) as root")
        )
        small_star_df = look_up(
            edges_df, _min_neighbors(edges_df), "node", "root", num_nodes
        )
        edges_df = materialize(
            small_star_df.selectExpr(
                "if(root = lowest, node, root) as node", "lowest as root"
            ).distinct()
        )
    return edges_df


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _count_nodes_if_unconverged(edges_df: DataFrame) -> int:
    """Return the graph's node count, or 0 once every component is a star rooted at its smallest node."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) as (node, downward)")
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("max(downward) = 1 and count(*) > 1 as is_inner")
    )
    return nodes_df.selectExpr("if(any(is_inner), count(*), 0)").first()[0]
