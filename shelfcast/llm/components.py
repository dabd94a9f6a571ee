"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is connected to.

    Returns (node, root). Links are rewired towards smaller nodes until every
    node points at its root: first each node's larger neighbours, then its
    smaller ones, move to its smallest neighbour. The number of rounds grows
    with the logarithm of the longest path. Each round is checkpointed.
    Nulls and links of a node with itself are ignored.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("hi", "lo").cast("long"))).first()
        if tuple(state) == before or state[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                edges.select("lo", "lo")).distinct()
        before = tuple(state)
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        large = large.distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi")
        edges = small.select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                                               F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo"))))
                             .alias("e")).select("e.*").where("hi > lo").distinct().checkpoint()
