"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked node.

    ``links`` has the columns ``a`` and ``b``. Each round lets every node point
    its larger neighbours at its smallest one, then every node its smaller
    neighbours (alternating large-star and small-star), until nothing changes;
    the number of rounds grows with the logarithm of the longest path. Links stay
    in tables of the shared folder. Self-links and nulls are ignored.
    """
    ordered = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, step, before = work.store(ordered(links), f"{name}-0"), 0, None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # What is at its smallest already stays linked through the star's centre.
        large = ordered(large.union(lowest.select("a", "low")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
        step += 1
        after = work.store(ordered(small), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
        now = after
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
