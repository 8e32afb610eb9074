"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges ``a``, ``b``; component is its smallest node.

    Each round moves every node to its smallest neighbour and carries the
    edges along, until no edge joins two different nodes. Rounds grow with
    the logarithm of a component's width; edges between equal nodes and
    repeated edges are allowed, null ends are dropped. No graph part is
    gathered in one task or on the driver. Every round is stored, so a lost
    executor costs at most one round.
    """
    edges = stored(edges.select("a", "b").dropna().distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to")), "moves")
        if labels is None:
            labels = moves
        else:
            step = moves.select(F.col("node").alias("to"), F.col("to").alias("next"))
            labels = stored(labels.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to")), "labels")
        for end in ("a", "b"):
            edges = edges.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        edges = stored(edges.where("a != b").distinct(), "edges")
    return labels.select("node", F.col("to").alias("component"))
