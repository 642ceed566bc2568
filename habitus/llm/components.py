"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitus.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component) from links (a, b).

    Every node takes the smallest label among its neighbours, then the label
    of that label, which halves the way left, until nothing changes. Labels
    are written after each pass, so neither a long lineage nor the driver
    holds the graph.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component"))
    changed = True
    while changed:
        labels = written(labels, "labels")
        offered = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("offer"))
        lower = labels.join(offered, labels["node"] == offered["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("component")
        )
        roots = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        moved = written(lower.join(roots, "component").select("node", "before", F.least("component", "root").alias("component")), "moved")
        changed = not moved.where("component <> before").isEmpty()
        labels = moved.select("node", "component")
    return labels
