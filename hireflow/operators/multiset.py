"""Multiset comparison of two DataFrames with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_diff(left: DataFrame, right: DataFrame, left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Distinct rows whose number of copies differs between the two sides.

    Both sides are tagged +1 / -1 and summed per distinct row in one
    aggregation (NULL equal to NULL), so there is no join and a row repeated
    many times is combined map-side.  ``side`` names the side with more
    copies and ``copies`` is the difference.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("__d")).unionByName(
        right.select(*cols, F.lit(-1).alias("__d"))
    )
    diff = tagged.groupBy(*cols).agg(F.sum("__d").alias("__diff")).where(F.col("__diff") != 0)
    return diff.select(
        *cols,
        F.when(F.col("__diff") > 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
        F.abs("__diff").cast("long").alias("copies"),
    )
