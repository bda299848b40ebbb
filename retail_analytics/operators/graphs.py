"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.sources.snapshots import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it.

    ``links`` has columns ``a`` and ``b`` of any type that has an order.  In each
    round a node takes the smallest root among its neighbours, then the root of that
    root, so long chains shrink by half.  Every round is written to shared storage.
    """
    links = links.where(F.col("a") != F.col("b")).select("a", "b")
    both = materialize(links.union(links.select("b", "a")).distinct())
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    while True:
        near = (
            both.join(roots.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        step = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), "root")
        ahead = roots.select(F.col("node").alias("next"), F.col("root").alias("ahead"))
        moved = materialize(
            step.join(ahead, "next", "left").select(
                "node", F.least("next", "ahead").alias("root"), (F.least("next", "ahead") != F.col("root")).alias("moved")
            )
        )
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots
