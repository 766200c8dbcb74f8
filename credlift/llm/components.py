"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlift.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (columns a and b).

    Each round joins a node to the first of its neighbours and itself, in an order drawn
    anew, and keeps the edges between what is left; the graph shrinks by a constant share
    whatever its shape.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        # the first round follows the ids: stars around their smallest node collapse at once
        def order(c: str, turn: int = turn) -> Column:
            return F.struct((F.xxhash64(F.lit(turn), c) if turn else F.col(c)).alias("rank"), F.col(c).alias("node"))

        both = edges.union(edges.select("b", "a"))
        firsts = saved(both.groupBy("a").agg(F.min(order("b")).alias("near")).select(
            F.col("a").alias("label"), F.least(order("a"), "near")["node"].alias("into")), "joined")
        labels = saved(labels.join(firsts, "label", "left").select("node", F.coalesce("into", "label").alias("label")), "labels")
        edges = saved(
            edges.join(firsts.toDF("a", "into_a"), "a").join(firsts.toDF("b", "into_b"), "b")
            .where("into_a <> into_b").select(F.col("into_a").alias("a"), F.col("into_b").alias("b")).distinct(), "edges")
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
