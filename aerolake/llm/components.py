"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for each node of ``links``
    (columns ``a`` and ``b`` of one orderable type) that is not a root itself.

    Alternates large-star and small-star rounds: every node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour, until the links no longer change. The number of rounds
    grows with the logarithm of the longest chain. Each round is cut off by a reliable checkpoint."""
    shared_root(links.sparkSession)
    now = (links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                        F.least("a", "b").alias("root")).distinct().checkpoint())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return now
        before = state
        both = now.select("node", F.col("root").alias("next")).unionByName(
            now.select(F.col("root").alias("node"), F.col("node").alias("next")))
        smallest = both.groupBy("node").agg(F.min("next").alias("m")).select(
            "node", F.least("node", "m").alias("m"))
        large = (both.where("next > node").join(smallest, "node")
                 .select(F.col("next").alias("node"), F.col("m").alias("root")).distinct())
        parent = large.groupBy("node").agg(F.min("root").alias("m"))
        pairs = large.join(parent, "node")
        now = (pairs.select(F.col("root").alias("node"), F.col("m").alias("root"))
               .where("node <> root").unionByName(parent.select("node", F.col("m").alias("root")))
               .distinct().checkpoint())
