"""Compute derived columns once, so later filters on them do not repeat the work.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting each column by its defining expression.  For costly
expressions (regular expressions, time parsing) used several times this
repeats the work for every use.  Emitting the values through a
one-row generator (``inline``) stops that: a filter on generated columns
stays above the generator, and the values are computed once per row in a
projection below it, where common subexpressions are shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus the given columns, each computed once per row."""
    tmp = {name: f"__derive_{name}" for name in columns}
    staged = df.select("*", *[expr.alias(tmp[name]) for name, expr in columns.items()])
    packed = F.struct(*[F.col(tmp[name]).alias(name) for name in columns])
    return staged.select("*", F.inline(F.array(packed))).drop(*tmp.values())
