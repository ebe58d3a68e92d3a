"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step joins the edges to an aggregate of them. This handles skew, such as a node with a third
of all edges, through map-side aggregation on one side and AQE skew splitting on the other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.tables import CheckpointFn
from rentscope.operators.joins import lookup_join


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_neighbours(edges, "node"), ["node"])
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.max("points").alias("points")
    )
    return degrees.filter("points AND degree > 1").count() == 0


def connected_components(input_edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is its component's minimum id.

    ``input_edges`` has two columns of node ids and is treated as undirected. Duplicate edges,
    self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = input_edges.toDF("a", "b").filter("a <> b")
    edges = checkpoint(
        valid_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges
