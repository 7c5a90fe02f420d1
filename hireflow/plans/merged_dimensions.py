"""Departments and jobs that were entered several times, merged, with all hires pointing to what remains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.functions.names import normalised_name
from hireflow.operators.components import connected_components
from hireflow.schemas import DIMENSION_LABEL
from hireflow.session import checkpointed
from hireflow.sources.table_store import TableStore, publish_tables


def remaining_ids(dimension: DataFrame, label: str) -> DataFrame:
    """(id, remains) for each id with a name: the smallest id that shares a normalised name with it, directly or through others."""
    named = dimension.select(F.col("id").alias("node"), normalised_name(label).alias("group")).where("node IS NOT NULL AND group IS NOT NULL")
    found = connected_components(named)
    return checkpointed(found.select(F.col("node").alias("id"), F.col("component").alias("remains")))


def merged_dimension(dimension: DataFrame, remaining: DataFrame, label: str) -> DataFrame:
    """One row per remaining id with its first name in code point order that is not blank, or NULL."""
    rows = dimension.where(F.col("id").isNotNull()).join(remaining, "id", "left")
    name = F.min(F.when(normalised_name(label).isNotNull(), F.col(label)))
    return rows.groupBy(F.coalesce("remains", "id").alias("id")).agg(name.alias(label))


def redirected(hires: DataFrame, column: str, remaining: DataFrame) -> DataFrame:
    """``hires`` with merged ids in ``column`` replaced; unknown and NULL ids stay."""
    moved = remaining.where("id <> remains").select(F.col("id").alias(column), "remains")
    return hires.join(moved, column, "left").withColumn(column, F.coalesce("remains", column)).drop("remains").select(*hires.columns)


def merge_duplicate_dimensions(spark: SparkSession, folder: str, hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> TableStore:
    """Write the merged dimensions and the hires as the new ``folder``, all or none; the given tables are only read."""
    tables = {}
    for name, key, df in (("departments", "department_id", departments), ("jobs", "job_id", jobs)):
        remaining = remaining_ids(df, DIMENSION_LABEL[name])
        tables[name] = merged_dimension(df, remaining, DIMENSION_LABEL[name])
        hires = redirected(hires, key, remaining)
    return publish_tables(spark, folder, {**tables, "hired_employees": hires})
