"""Running sums and extremes over long logs, without gathering a whole log in one task.

A window over all events of a busy key would sort them in a single task.  Here each day is
summarised first; the running value at an event is that of all days before, combined with the
running value within its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMBINE = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def running(events: DataFrame, keys: list[str], how: str, value: str, out: str, backwards: bool = False) -> DataFrame:
    """``events`` plus ``out``: the sum, maximum or minimum of ``value`` over the key's events up to each one.

    Events are ordered by ``seq``, a struct that begins with their time ``requested_at``; the event
    itself counts.  ``backwards`` runs from the last event to the first.  NULL values count for nothing.
    ``keys`` must not be NULL.
    """
    agg, combine = COMBINE[how]
    direction = F.desc if backwards else F.asc
    dated = events.withColumn("__day", F.to_date("seq.requested_at"))
    days = dated.groupBy(*keys, "__day").agg(agg(value).alias("__total"))
    before = Window.partitionBy(*keys).orderBy(direction("__day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("__before", agg("__total").over(before)).drop("__total")
    within = Window.partitionBy(*keys, "__day").orderBy(direction("seq"))
    rows = dated.withColumn("__within", agg(value).over(within)).join(days, [*keys, "__day"])
    return rows.withColumn(out, combine(F.col("__within"), F.col("__before"))).drop("__day", "__within", "__before")
