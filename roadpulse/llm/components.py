"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node but the roots.

    ``links`` has two columns of one type, in either direction; repeats and links
    of a node to itself do no harm. Each step hangs every node's larger
    neighbours, then its smaller ones, on the least node among them, until the
    links are stars around the roots. The links of each step are saved, so a
    lost executor costs one step at most.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    stars = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where("node > root")
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        large = (
            both.where("root > node").join(least, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        )
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").where("root > low").select(
            F.col("root").alias("node"), F.col("low").alias("root")
        )
        stars = small.unionByName(low.withColumnRenamed("low", "root")).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38)"))).first()
        if now == mark:
            return stars
        mark = now
