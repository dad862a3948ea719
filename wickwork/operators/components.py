"""Connected components of a graph represented as a DataFrame of edges.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of steps grows with the logarithm of a
component's size rather than with its diameter, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.session import truncate_lineage, prepare_join_side


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of the same orderable type. Roots themselves get no row.
    """
    endpoint_columns = edges.columns
    directed_edges = truncate_lineage(
        edges.select(
            F.greatest(*endpoint_columns).alias("node"),
            F.least(*endpoint_columns).alias("root"),
        )
        .filter("node != root")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = truncate_lineage(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return edges.join(prepare_join_side(min_neighbours), "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return (
        edges.join(prepare_join_side(min_neighbours), "node")
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (member, links_down)")
        .groupBy("member")
        .agg(F.bool_or("links_down").alias("links_down"), F.count("*").alias("degree"))
        .filter("links_down AND degree > 1")
        .isEmpty()
    )
