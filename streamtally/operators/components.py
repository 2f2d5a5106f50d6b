"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.workarea import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b; both numbers or both text) with the smallest node it can reach.

    Returns (node, component) for the nodes that differ from their component's smallest node.
    Each pass links every node's larger neighbours to its smallest one, then its smaller
    neighbours likewise, until only stars are left, after about log2(nodes) passes. A hub's
    edges are spread over tasks: minima are combined before the shuffle, and adaptive execution
    splits the joins. Edges with a null end and loops are ignored.
    """
    now = stored(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .where("node > component and a is not null and b is not null")
        .distinct(),
        "edges",
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return now
        before = state
        now = stored(_link_smaller(_link_larger(now)), "edges")


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("component", "node"))
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    least = least.select("node", F.least("least", "node").alias("least"))
    return (
        both.join(least, "node")
        .where("component > node")
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = edges.join(least, "node").where("component > least").select("component", "least")
    return least.union(moved).toDF("node", "component").distinct()
