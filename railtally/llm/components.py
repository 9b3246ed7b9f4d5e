"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: node and root, for all nodes in `links` (a, b).

    Every turn points nodes at the smallest neighbour they know and passes that on to their other
    neighbours, so paths shorten by half or more; it ends when nothing changes. Minima are
    aggregated before they are joined, so a node with very many links is not gathered anywhere.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours of a node, and the node itself, now point at its smallest neighbour.
        shorter = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        low = shorter.groupBy("a").agg(F.min("b").alias("least"))
        following = stored(shorter.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                           .unionByName(low.select("a", F.col("least").alias("b")))
                           .where("a != b").distinct(), "links")
        # Done when every node has one link and no node that is pointed at points further.
        inner = following.join(following.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        settled = inner.isEmpty() and following.groupBy("a").count().where("count > 1").isEmpty()
        links = following
        if settled:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
