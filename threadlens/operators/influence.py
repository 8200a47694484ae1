"""Influence in a directed graph: a node counts for as much as those that point to it.

A reader who goes from node to node follows one of a node's edges with
probability 0.85 and else starts anew anywhere; a node's influence is the share
of time spent there. Nodes without edges of their own start the reader anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.settings import ensure_checkpoint_dir

FOLLOW = 0.85
STEPS_PER_JOB = 4


def influence(edges: DataFrame, error: float = 0.0005) -> DataFrame:
    """``(node, given, received, influence)`` of every node of ``edges``, distinct pairs ``(source, target)``.

    ``given`` and ``received`` count a node's edges; the influences add up to 1.
    Up to a common factor they are x = 1 + 0.85 S(x), where S hands each node's x
    in equal parts to its targets. So x is the sum of what arrives over all
    steps: everyone starts with 1, and each step hands on what the last one
    brought. Once no node receives more than ``error``, all later steps together
    add less than ``error`` times x, which bounds every node's relative error.

    A step is one join and one grouping. Nodes and edges stay distributed; the
    caller's process only sees the largest arrival and the final sum.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    ends = edges.select(F.col("source").alias("node"), one.alias("given"), none.alias("received")).unionByName(
        edges.select(F.col("target").alias("node"), none.alias("given"), one.alias("received"))
    )
    nodes = ends.groupBy("node").agg(F.sum("given").alias("given"), F.sum("received").alias("received")).checkpoint()
    shares = nodes.filter("given > 0").select(F.col("node").alias("source"), (FOLLOW / F.col("given")).alias("share"))
    weighted = edges.join(shares, "source").checkpoint()

    state = nodes.select("node", F.lit(1.0).alias("x"), F.lit(1.0).alias("arrived"))
    while True:
        for _ in range(STEPS_PER_JOB):
            moving = state.filter("arrived > 0").select(F.col("node").alias("source"), "arrived")
            handed = weighted.join(moving, "source").select(F.col("target").alias("node"), (F.col("arrived") * F.col("share")).alias("arrived"))
            both = state.select("node", "x", F.lit(0.0).alias("arrived")).unionByName(handed.select("node", F.col("arrived").alias("x"), "arrived"))
            state = both.groupBy("node").agg(F.sum("x").alias("x"), F.sum("arrived").alias("arrived"))
        state = state.checkpoint()
        largest, total = state.agg(F.max("arrived"), F.sum("x")).first()
        if largest is None or largest <= error:
            break
    return nodes.join(state, "node").select("node", "given", "received", (F.col("x") / F.lit(total)).alias("influence"))
