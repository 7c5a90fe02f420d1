"""Reading the hiring tables and the upload and request logs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hireflow.schemas import TABLE_SCHEMAS, project_by_schema
from hireflow.session import table_path


class HiringTables(NamedTuple):
    hires: DataFrame
    departments: DataFrame
    jobs: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; the three hiring tables get their fixed schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    return df if schema is None else project_by_schema(df, schema)


def hiring_tables(spark: SparkSession, data_dir: str) -> HiringTables:
    return HiringTables(
        read_table(spark, data_dir, "hired_employees"),
        read_table(spark, data_dir, "departments"),
        read_table(spark, data_dir, "jobs"),
    )
