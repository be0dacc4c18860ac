"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped minimum and a join, the number of rounds grows with the logarithm of
the component size rather than its diameter, and no node's neighbourhood is
ever materialised as a list. Lineage is cut after each round with a reliable
checkpoint in the session's checkpoint folder, so a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.session import checkpoint_root


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of u to the smallest node of u's neighbourhood."""
    both = _both_directions(edges)
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(mins, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    both = _both_directions(edges)
    smaller = both.where(F.col("v") <= F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(mins, "u")
    return (
        linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(linked.select("u", F.col("m").alias("v")))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``node, component``: the smallest node id in each node's component.

    ``nodes`` has a column ``node``; ``edges`` has ``u`` and ``v`` (same type).
    Isolated nodes are their own component. Self-loops are ignored.
    """
    checkpoint_root(nodes.sparkSession)
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    for _ in range(max_rounds):
        after_large = _large_star(current)
        after_small = _small_star(after_large).checkpoint()
        changed = after_small.join(current, ["u", "v"], "left_anti").limit(1).count() > 0 or (
            current.join(after_small, ["u", "v"], "left_anti").limit(1).count() > 0
        )
        current = after_small
        if not changed:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    both = _both_directions(current)
    labels = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(labels.withColumnRenamed("u", "node"), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
