"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centsible.llm.staging import stage


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it can reach.

    Each round points every neighbour of a node at the smallest node among them
    (first the larger neighbours, then the smaller ones), which shortens paths by
    a constant factor and keeps the number of links, until nothing changes. Every
    round is a table of its own in the checkpoint folder.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
    current = stage(ordered.distinct(), "links")
    before = None
    while True:
        both = current.union(current.select("parent", "child")).toDF("node", "near")
        low = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("near > node").join(low, "node").select(F.col("near").alias("child"), F.col("low").alias("parent"))
        large = large.distinct()
        small = large.groupBy("child").agg(F.min("parent").alias("low"))
        up = large.join(small, "child").where("parent <> low").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
        current = stage(up.union(small.select("child", "low")).distinct(), "links")
        # The links are final once a round leaves their number and content as they were.
        after = current.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if after == before:
            return current.union(current.select("parent", "parent").distinct()).toDF("node", "root")
        before = after
