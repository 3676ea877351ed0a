"""Connected components of an edge list, computed in Spark by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from rosterlake.llm.corpus import checkpoint_and_free_shuffles


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (`node`, `parent`) edges, set each node's `parent` to its component's minimum node.

    The minimum node itself has no output row. Each iteration hooks a node's other smaller
    neighbours to its smallest one, then jumps to that neighbour's smallest, halving path lengths.
    Parents use partial aggregation, and both joins are plain equi-joins that Spark can split on skew.
    """
    endpoints = greatest("node", "parent").alias("node"), least("node", "parent").alias(
        "parent"
    )
    edges = checkpoint_and_free_shuffles(
        input_edges.select(*endpoints).filter("node > parent").distinct()
    )
    while True:
        min_parents = checkpoint_and_free_shuffles(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        child = expr("if(parent = lowest, node, parent)").alias("child")
        hooked_edges = edges.join(min_parents, "node").select(
            child, "parent", col("lowest").alias("node")
        )
        shortcut_edges = hooked_edges.join(min_parents, "node", "left").selectExpr(
            "child AS node",
            "coalesce(lowest, node) AS parent",
            "coalesce(lowest, node) != parent AS moved",
        )
        updated_edges = checkpoint_and_free_shuffles(
            shortcut_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if not updated_edges.agg(F.max("moved")).first()[0]:
            return edges
