"""Connected components of a link table, by alternating star contractions.

A *large-star* step links every larger neighbour of a node to the smallest node around it; a
*small-star* step does the same for the smaller ones. The links shrink to one star per component in
a logarithmic number of rounds, and no step gathers the neighbours of a node in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelflow.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """Components of ``links`` (columns ``a`` and ``b``, both long).

    Returns ``node`` and ``component`` (the smallest node reachable), one row per linked node.
    Nulls and self-links are ignored, repeated links count once. An empty table gives an empty one.
    """
    edges = store(_oriented(links.where("a is not null and b is not null")), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        edges = _small_star(_large_star(edges))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    around = edges.select("a", "b").union(edges.select("b", "a"))
    # The minima are stored first, so that the join reads two plain exchanges and a hub can be split.
    lowest = store(around.groupBy("a").agg(F.min("b").alias("low")), "components")
    linked = around.join(lowest, "a").where("b > a").select("b", F.least("a", "low").alias("low"))
    return store(linked.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "components")


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = store(edges.groupBy("a").agg(F.min("b").alias("low")), "components")
    moved = edges.join(lowest, "a").where("b <> low").select("b", "low")
    return store(lowest.select("a", F.col("low").alias("b")).union(moved).distinct(), "components")
