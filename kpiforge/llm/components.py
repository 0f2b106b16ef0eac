"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has links; ``links`` has longs a and b.

    Every round points each node to the smallest label around it and then follows that
    label's own pointer, so even long chains take few rounds.
    """
    both = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                   .filter("a != b").distinct(), "links")
    labels = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("a").alias("b"), F.col("label").alias("other")), "b")
                .groupBy("a").agg(F.min("other").alias("other")))
        lower = labels.join(near, "a").select("a", "label", F.least("label", "other").alias("next"))
        jump = labels.select(F.col("a").alias("next"), F.col("label").alias("beyond"))
        moved = written(lower.join(jump, "next", "left").select(
            "a", F.least("next", F.coalesce("beyond", "next")).alias("label"), F.col("label").alias("old")), "labels")
        labels = moved.select("a", "label")
        if moved.filter("label != old").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
