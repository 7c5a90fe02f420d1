"""Connected components of a bipartite membership graph by min-label propagation.

Nodes belong to groups (for example, employee ids to a shared name, department
and day).  Two nodes are connected when they share a group, transitively.
Each round sends every group the smallest label among its members and every
node the smallest label among its groups -- two aggregations with partial
minima, so a group holding a large share of the nodes is reduced map-side
and no pairs of nodes are ever formed.  Labels are then shortcut by pointer
jumping.  Each round's labels are checkpointed to cut the lineage, which
also lets a lost executor recompute from the last round instead of from
the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.session import checkpointed

# Guard against a non-terminating loop; pointer jumping needs about log2(diameter) rounds.
MAX_ROUNDS = 1000


def _label_sum(labels: DataFrame) -> int:
    """Sum of all labels as an exact decimal (no overflow), computed on the executors."""
    return labels.agg(F.sum(F.col("c").cast("decimal(38,0)"))).first()[0] or 0


def connected_components(membership: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Label every node with the smallest node of its component.

    ``membership`` has one row per (node, group) pair; nodes must be
    non-NULL and orderable.  Returns (node, component).
    """
    edges = membership.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    edges = checkpointed(edges)
    labels = edges.select("n").distinct().withColumn("c", F.col("n"))
    # Labels only decrease, so an unchanged sum of labels means no label changed.
    total = _label_sum(labels)
    for _ in range(MAX_ROUNDS):
        g_min = edges.join(labels, "n").groupBy("g").agg(F.min("c").alias("gc"))
        n_min = edges.join(g_min, "g").groupBy("n").agg(F.min("gc").alias("nc"))
        new = labels.join(n_min, "n", "left").select(
            "n", F.least(F.col("c"), F.coalesce(F.col("nc"), F.col("c"))).alias("c")
        )
        # Pointer jumping: a node takes its label's label, which halves chains.
        jumped = new.alias("a").join(new.alias("b"), F.col("a.c") == F.col("b.n"), "left").select(
            F.col("a.n").alias("n"), F.least(F.col("a.c"), F.coalesce(F.col("b.c"), F.col("a.c"))).alias("c")
        )
        jumped = checkpointed(jumped)
        new_total = _label_sum(jumped)
        labels = jumped
        if new_total == total:
            break
        total = new_total
    else:
        raise RuntimeError(f"components did not converge in {MAX_ROUNDS} rounds")
    return labels.select(F.col("n").alias(node), F.col("c").alias("component"))
