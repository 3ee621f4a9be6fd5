"""Connected components of a link table, by alternating star contraction.

Every round replaces links by links to a smaller node, with one aggregation and one
join on the node, so no group's links are ever gathered in one place; the number of
rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.staging import by_shuffle, stage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    ``larger_only`` moves the neighbours above the node; otherwise those below it move,
    and the node with them.
    """
    smallest = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    if larger_only:
        moved = links.where("b > a").join(by_shuffle(smallest), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        below = links.where("b < a").join(by_shuffle(smallest), "a")
        moved = below.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in a link.

    ``links`` has two columns of one orderable type; order, repeats, self-links and NULLs
    do not matter. Nodes without a link to another node have no row.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    pairs = stage(pairs, "links")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = stage(_to_smallest(both, True), "links")
        pairs = stage(_to_smallest(stars, False), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
