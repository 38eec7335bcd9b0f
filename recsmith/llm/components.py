"""Connected components of a link table by alternating star steps.

Each step replaces links by links to the smallest neighbour. Nothing is gathered by node:
smallest neighbours are aggregates, which are joined back. The number of steps grows with
the logarithm of the longest chain of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.llm.tables import stored


def _linked(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours, and itself, to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"), F.col("a").alias("u"))
    if larger:
        return moved.where("a > u and a > b").select("a", "b")
    own = least.select("a", F.col("m").alias("b"))
    return moved.select("a", "b").unionByName(own).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node (``root``) of each ``node``'s component, for links (``a``, ``b``) between any sortable keys.

    Nodes without a link to another node aren't returned. Repeated and reversed links do no harm.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        # A count and an order-free sum of hashes tell whether a step changed anything.
        before, state = state, tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        now = stored(_linked(_linked(now, True), False))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
