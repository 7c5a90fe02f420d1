"""Connected components of links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round gives a node the smallest label next to it, and then its label's label, so a
    chain halves with every round.  Rounds are written to the shared folder.  Links with a
    NULL end must be left out by the caller; repeated links do no harm.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = near.join(labels, near.a == labels.node).select("node", "component", F.least("component", "near").alias("lower"))
        label = labels.select(F.col("node").alias("label"), F.col("component").alias("lowest"))
        lowest = F.least("lower", "lowest")
        moved = lower.join(label, lower.lower == label.label).select("node", lowest.alias("component"), (lowest < F.col("component")).alias("moved"))
        moved = stored(moved, "labels")
        labels = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return labels
