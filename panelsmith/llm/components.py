"""Distributed connected components over an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from panelsmith.llm.tables import checkpoint_table, summary


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` has two ID columns. Each iteration sets a node's parent to its smallest neighbour, links the
    node to its grandparent, and rewires its other edges to the parents of both endpoints (connect, shortcut and
    alter; Liu and Tarjan, 2019). The edge count never grows, and the graph converges to one star per component.
    """
    pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = checkpoint_table(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS neighbour"
        ).distinct()
    )
    while True:
        edges = checkpoint_table(_shortcut_edges(edges))
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("neighbour").alias("root"))


def replace_with_root(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node ID in ``column`` with the root of its component."""
    joined_df = df.join(components.toDF(column, "_root"), column, "left")
    return joined_df.withColumn(column, coalesce("_root", column)).select(df.columns)


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    parents_df = summary(edges, ["node"], parent=F.min("neighbour"))
    joined_df = edges.join(parents_df, "node", "left").join(
        parents_df.toDF("neighbour", "beyond"), "neighbour", "left"
    )
    rewired_df = joined_df.selectExpr(
        "if(neighbour = parent, node, parent) AS one",
        "coalesce(beyond, neighbour) AS other",
        "neighbour != parent OR beyond IS NOT NULL AS moved",
    )
    edge_keys = [
        greatest("one", "other").alias("node"),
        least("one", "other").alias("neighbour"),
    ]
    return (
        rewired_df.filter("one != other")
        .groupBy(*edge_keys)
        .agg(F.max("moved").alias("moved"))
    )
