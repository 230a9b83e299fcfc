"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shabda.llm.common import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the least node of its neighbourhood."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _least_neighbour(both).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them. Needs u > v."""
    least = _least_neighbour(links)
    moved = links.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, both long).

    The component is its smallest node. Each round halves the depth of what is left at
    least, so the number of rounds grows with the logarithm of the longest chain; one round
    is two joins of the link table. The smallest node of each component, which nothing ties
    to another, is not listed. No links give no rows.
    """
    current = stored(links.filter("a <> b")
                     .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                     .distinct(), "links")
    mark = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = seen
        current = stored(_small_star(_large_star(current).distinct()).distinct(), "links")
