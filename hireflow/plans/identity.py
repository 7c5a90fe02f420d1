"""Employee identity: ids that probably belong to one person.

Two ids are linked when some row of each has the same normalised name, the
same department and the same UTC hire date; clusters are the connected
components of these links.  Only groups holding two or more ids enter the
component search; every other id is a cluster of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.functions.hire_time import hire_instant
from hireflow.functions.names import normalised_name
from hireflow.operators.components import connected_components
from hireflow.operators.derive import derive
from hireflow.session import checkpointed


def hire_identity_clusters(hires: DataFrame) -> DataFrame:
    """Per non-NULL id: the smallest id of its cluster and the cluster's size."""
    ids = hires.where(F.col("id").isNotNull()).select("id").distinct()
    t = derive(
        hires.where(F.col("id").isNotNull()),
        {"hire_date": F.to_date(hire_instant("datetime")), "normalised": normalised_name("name")},
    )
    keyed = t.where(
        F.col("normalised").isNotNull() & F.col("department_id").isNotNull() & F.col("hire_date").isNotNull()
    )
    membership = checkpointed(
        keyed.select(
            F.col("id").alias("node"), F.struct("normalised", "department_id", "hire_date").alias("group")
        ).distinct()
    )
    # Only groups holding two or more ids link anything; the rest are singletons.
    # Their smallest id stands for the group, so that the search moves integers only.
    linking = membership.groupBy("group").agg(F.min("node").alias("hub"), F.count("*").alias("ids")).where("ids >= 2")
    linked = membership.join(checkpointed(linking.select("group", "hub")), "group")
    comp = connected_components(linked.select("node", F.col("hub").alias("group")))
    # Linked ids get their component and its size; every other id is alone.
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    linked = comp.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
    alone = ids.join(linked.select("id"), "id", "left_anti").select(
        "id", F.col("id").alias("cluster_id"), F.lit(1).cast("long").alias("cluster_size")
    )
    return linked.unionByName(alone)
