"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the least node that it is connected with.

    Each round hangs the neighbours of a node under the least of them, first the greater
    ones and then the smaller ones, until only stars are left. The rounds grow with
    the logarithm of the longest path. Edges with a NULL end, or from a node to itself, are ignored.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(eager=True)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("top"))
        upper = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("top"))
        lower = upper.join(least, "a").where("b > top").select(F.col("b").alias("a"), F.col("top").alias("b"))
        links = lower.union(least.select("a", "top")).distinct().checkpoint(eager=True)
        hung_twice = links.groupBy("a").count().where("count > 1").select("a")
        in_the_middle = links.select("a").join(links.select(F.col("b").alias("a")), "a", "left_semi")
        if hung_twice.union(in_the_middle).isEmpty():
            tops = links.select("b").distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops.select("b", "b"))
