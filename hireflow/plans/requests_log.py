"""Audits of the service's request log: refused names, missing restore sources, call counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.functions.names import unsafe_backup_name
from hireflow.plans.uploads import known_target


def unsafe_backup_names(requests: DataFrame) -> DataFrame:
    """Backup and restore calls whose name or table would be refused before any I/O."""
    calls = requests.where(F.col("route").isin("backup", "restore"))
    calls = calls.withColumn("unsafe_name", unsafe_backup_name("name_file")).withColumn(
        "unknown_table", ~known_target("table_arg")
    )
    return calls.where(F.col("unsafe_name") | F.col("unknown_table")).select(
        "request_id", "route", "name_file", "table_arg", "unsafe_name", "unknown_table"
    )


def successful_backups(requests: DataFrame) -> DataFrame:
    """Backup calls with a safe name and a known table."""
    return requests.where(
        (F.col("route") == "backup") & ~unsafe_backup_name("name_file") & known_target("table_arg")
    )


def missing_restore_sources(requests: DataFrame) -> DataFrame:
    """For each restore call, the latest earlier successful backup of the same name, if any.

    An as-of lookup: backups and restores of a name are ordered by time in
    one window (restores before backups at the same instant, so a backup
    must be strictly earlier), and each restore takes the last backup seen.
    """
    backups = successful_backups(requests).select(
        "name_file", "requested_at", F.lit(1).alias("__kind"), F.col("table_arg").alias("__src"),
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("string").alias("table_arg"),
    )
    restores = requests.where(F.col("route") == "restore").select(
        "name_file", "requested_at", F.lit(0).alias("__kind"), F.lit(None).cast("string").alias("__src"),
        "request_id", "table_arg",
    )
    w = (
        Window.partitionBy("name_file")
        .orderBy("requested_at", "__kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = backups.unionByName(restores).withColumn("source_table", F.last("__src", ignorenulls=True).over(w))
    out = both.where(F.col("__kind") == 0)
    return out.select(
        "request_id",
        "name_file",
        F.col("source_table").isNotNull().alias("found"),
        "source_table",
        (F.col("source_table").isNotNull() & ~F.col("source_table").eqNullSafe(F.col("table_arg"))).alias(
            "other_table"
        ),
    )


def report_counts_by_route(requests: DataFrame) -> DataFrame:
    """Service calls per route, year and month."""
    return requests.groupBy(
        "route",
        F.year("requested_at").cast("int").alias("year"),
        F.month("requested_at").cast("int").alias("month"),
    ).agg(F.count("*").alias("calls"))
