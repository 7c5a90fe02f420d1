"""JSON records: one object per result row, NULL fields kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_object(df: DataFrame, cols: list[str] | None = None) -> Column:
    """A JSON object per row with the given columns; NULL values are written as null."""
    names = cols or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})
