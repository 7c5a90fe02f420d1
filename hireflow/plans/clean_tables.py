"""The three hiring tables rebuilt from their rows and all uploads, without double loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.plans import uploads as up
from hireflow.schemas import DIMENSION_LABEL, TABLE_SCHEMAS
from hireflow.sources.table_store import TableStore, publish_tables


def given_labels(dimension: DataFrame, label: str) -> DataFrame:
    """One name for each id of a dimension table: the first in code point order that is not NULL."""
    return dimension.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(label).alias(label))


def clean_dimension(dimension: DataFrame, latest: DataFrame, label: str) -> DataFrame:
    """One row per id of the table or of the ``latest`` uploaded labels (id, label), which go first."""
    given = given_labels(dimension, label).withColumnRenamed(label, "given")
    both = given.join(latest.select("id", "label", F.lit(True).alias("uploaded")), "id", "full")
    return both.select("id", F.when(F.col("uploaded"), F.col("label")).otherwise(F.col("given")).alias(label))


def clean_hires(hires: DataFrame, uploads: DataFrame) -> DataFrame:
    """The different rows among the fact table and the uploads that load; NULLs are equal to each other."""
    columns = TABLE_SCHEMAS["hired_employees"].fieldNames()
    return hires.select(*columns).unionByName(up.hire_rows_to_append(uploads).select(*columns)).distinct()


def rebuild_clean_tables(
    spark: SparkSession, folder: str, hires: DataFrame, departments: DataFrame, jobs: DataFrame, uploads: DataFrame
) -> TableStore:
    """Write the three clean tables as the new ``folder``, all or none; the given tables are only read."""
    latest = up.latest_labels(uploads)
    tables = {"hired_employees": clean_hires(hires, uploads)}
    for name, df in (("departments", departments), ("jobs", jobs)):
        tables[name] = clean_dimension(df, latest.where(F.col("target_table") == name), DIMENSION_LABEL[name])
    return publish_tables(spark, folder, tables)
