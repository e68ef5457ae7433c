"""Connected components of a graph given as edges, by joins over ever smaller labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlake.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it is connected with.

    Each round gives a node the smallest label around it and then that label's
    own label, so the rounds grow with the logarithm of the longest path.
    """
    links = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    links = written(links, "links")
    labels = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component"))
    while True:
        labels = written(labels, "labels")
        far = labels.select(F.col("node").alias("b"), F.col("component").alias("seen"))
        near = links.join(far, "b").groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("seen"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "seen").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        moved = written(lower.join(jump, "component").select("node", "old", F.least("component", "root").alias("component")), "labels")
        if not moved.where("component < old").limit(1).count():
            return labels
        labels = moved.select("node", "component")
