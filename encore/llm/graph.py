"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.storage import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Each round gives a node the smallest name among itself and its neighbours,
    then the name that this name's node has. Long chains thus shrink by a
    factor each round. Names travel with partial minima, so a node with very
    many edges loads no single task. Every round is checkpointed.
    """
    both = checkpointed(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct())
    names = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(names, both.b == names.node).select(F.col("a").alias("node"), "component")
        least = near.union(names.select("node", "component")).groupBy("node").agg(F.min("component").alias("component"))
        further = names.select(F.col("node").alias("_via"), F.col("component").alias("_next"))
        renamed = least.join(further, F.col("component") == F.col("_via")).select("node", F.least("component", "_next").alias("component"))
        old = names.withColumnRenamed("component", "_old")
        renamed = checkpointed(renamed.join(old, "node"))
        names = renamed.select("node", "component")
        if renamed.filter("component != _old").isEmpty():
            return names
