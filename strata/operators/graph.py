"""Connected components of large graphs.

``linked_components`` alternates two steps that rewire edges towards smaller
nodes until every component is a star around its smallest node.  In the
first, each node passes its greater neighbours to the smallest it knows; in
the second, its smaller ones.  The number of rounds grows with the logarithm
of a component's size, not with the length of its longest chain, and the
edges never get more than they were plus one per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's greater neighbours to the smallest of the node and its neighbours."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _smaller_together(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; ``a`` is the greater end of each edge."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def linked_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another: the smallest node it can reach."""
    a, b = F.col(left), F.col(right)
    now = materialize(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        # Once the edges are stars around smallest nodes, both steps leave them as they are.
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        now = materialize(_smaller_together(_towards_smallest(now)))
    roots = now.select("b").distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))


def connected_components(links: DataFrame, entity: str = "id", link: str = "link") -> DataFrame:
    """``(entity, component)``: the smallest entity id reachable through shared links.

    Entities and the values they share (an e-mail key, a tax id) form a
    graph with two kinds of nodes.  It has the same components as one that
    links each entity to the smallest entity with the same value.
    """
    pairs = links.select(F.col(entity).alias("entity"), F.col(link).alias("link")).distinct()
    lowest = pairs.groupBy("link").agg(F.min("entity").alias("low"))
    found = linked_components(pairs.join(lowest, "link").select("entity", "low"), "entity", "low")
    return pairs.select("entity").distinct().join(found, F.col("entity") == F.col("node"), "left").select(
        F.col("entity").alias(entity), F.coalesce("component", "entity").alias("component"))
