"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    return (down.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v"))))


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """``node, component`` for every node of ``edges``; a component is named by its smallest node.

    Alternates large-star and small-star steps, so the number of rounds grows with
    the logarithm of the longest chain, and stops when nothing changes. A node with
    very many edges is only ever aggregated or joined, never gathered in one task.
    Edges with a null end are ignored; a node that only links to itself is its own
    component.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    given = edges.select(F.col(source).alias("u"), F.col(target).alias("v")).dropna().distinct().checkpoint()
    current, seen = given.filter("u != v"), None
    while True:
        current = _small_star(_large_star(current).distinct()).distinct().checkpoint()
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    linked = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    nodes = given.select(F.col("u").alias("node")).union(given.select(F.col("v").alias("node"))).distinct()
    return (nodes.join(linked, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
