"""Connected components of links between rows, found by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genosurv.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node of the links ``a`` and ``b``.

    Each round ties a node's neighbours to its smallest neighbour, first the
    larger ones, then the smaller ones, until every node hangs on its root. The
    number of rounds grows with the logarithm of the longest chain. Roots
    themselves are not listed.
    """
    larger, smaller = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    edges = stored(links.select(larger, smaller).where("node > root").distinct(), "links")
    seen = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()) != seen:
        seen = state
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        tied = F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))
        small = large.join(least, "node").select(F.explode(tied).alias("edge"))
        edges = stored(small.select("edge.*").where("node > root").distinct(), "links")
    return edges
