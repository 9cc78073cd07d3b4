"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``, no nulls).

    The component is its smallest node. In each round every node joins the neighbour with
    the most links (ties: by a hash that changes with the round), and edges are drawn anew
    between what has been joined. Stars vanish in one round and chains shrink by a constant
    share, so a few rounds suffice; nothing is gathered on the driver.
    """
    edges = stage(edges.where("a <> b").select("a", "b").distinct(), "edges")
    joined = None
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        weight = both.groupBy("a").agg(F.count(F.lit(1)).alias("links"))
        rank = F.struct("links", F.xxhash64("node", F.lit(turn)), "node")
        ranked = stage(weight.withColumnRenamed("a", "node").select("node", rank.alias("rank")), "ranks")
        best = (
            both.join(ranked.withColumnRenamed("node", "b"), "b")
            .groupBy("a")
            .agg(F.max("rank").alias("best"))
            .withColumnRenamed("a", "node")
        )
        step = stage(
            best.join(ranked, "node").select("node", F.greatest("best", "rank")["node"].alias("to")), "joined-nodes"
        )
        if joined is None:
            joined = step
        else:
            moved = joined.join(step.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left")
            joined = stage(moved.select("node", F.coalesce("next", "to").alias("to")), "joined-nodes")
        ends = edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        ends = ends.join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        pair = ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        edges = stage(pair.distinct(), "edges")
        turn += 1
    if joined is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = joined.groupBy("to").agg(F.min("node").alias("component"))
    return joined.join(least, "to").select("node", "component")
