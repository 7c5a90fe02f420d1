"""Joins of the fact table with its dimensions.

No join carries a broadcast hint.  Spark compares a side's measured size in bytes with
``spark.sql.autoBroadcastJoinThreshold``; beyond it both sides are shuffled, and adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str = "id",
    keep: list[str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join a dimension on ``fact_key = dim_key``, keeping ``keep`` columns of the dimension.

    NULL keys never match.  A repeated dimension id yields one output row per
    matching dimension row, as an inner join does.
    """
    cols = keep if keep is not None else [c for c in dim.columns if c != dim_key]
    right = dim.select(F.col(dim_key).alias("__dim_key"), *cols)
    return fact.join(right, F.col(fact_key) == F.col("__dim_key"), how).drop("__dim_key")
