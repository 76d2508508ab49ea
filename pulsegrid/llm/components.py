"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.storage import settled


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``), the smallest node it can reach.

    Large-star and small-star steps alternate until every node is linked to the
    smallest one of its component alone. Each step
    is a minimum per node and a join back to the links, so no node's neighbours are ever
    gathered, and the number of rounds grows with the logarithm of the graph's size.
    """

    def star(pairs: DataFrame, upward: bool) -> DataFrame:
        """Link each node's larger (else its smaller) neighbours to its least neighbour."""
        if upward:
            seen = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            seen = pairs
        least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = seen.where(F.col("b") > F.col("a")) if upward else seen
        joined = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not upward:
            joined = joined.unionByName(least.select("a", F.col("least").alias("b")))
        return joined.where("a > b").distinct()

    def is_flat(pairs: DataFrame) -> bool:
        """Whether each node has one link at most, and leads to a node without one."""
        ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(pairs.select(F.col("b").alias("node"), F.lit(None).cast("int").alias("up")))
        links = ends.groupBy("node").agg(F.count("up").alias("up"), F.count_if(F.col("up").isNull()).alias("down"))
        return not links.where("up > 1 or (up = 1 and down > 0)").count()

    # Every link runs from its larger node a to its smaller node b.
    pairs = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while not is_flat(pairs):
        pairs = settled(star(star(pairs, True), False))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
