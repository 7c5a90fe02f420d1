"""Append, backup and restore commands on tables and backups that the caller names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.plans import uploads as up
from hireflow.plans.backup import HIRING_TABLES, backup_table, restore_table
from hireflow.schemas import DIMENSION_LABEL
from hireflow.sources.catalog_tables import CatalogTables
from hireflow.sources.table_store import TableStore

Tables = CatalogTables | TableStore


def append_uploads(tables: Tables, table: str, uploads: DataFrame) -> None:
    """Append the rows of every upload for ``table`` that loads."""
    if table == "hired_employees":
        rows = up.hire_rows_to_append(uploads)
    else:
        rows = up.dimension_rows_to_append(uploads).where(F.col("target_table") == table)
        rows = rows.withColumnRenamed("label", DIMENSION_LABEL[table])
    tables.append(table, rows)


def row_counts(df: DataFrame, table: str) -> DataFrame:
    """The rows of a table and how many different ones there are; NULLs are equal to each other.

    Rows are told apart by 128 bits of a SHA-256 hash, so that only these are shuffled.  The hashed JSON
    leaves out NULLs and quotes text, so two different rows never give the same.
    """
    row = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*df.columns)), 256)), 1, 16)
    different = df.groupBy(row.alias("row")).agg(F.count("*").alias("copies"))
    rows = F.coalesce(F.sum("copies"), F.lit(0)).cast("long")
    return different.agg(rows.alias("row_count"), F.count("*").alias("distinct_rows")).select(F.lit(table).alias("table_name"), "*")


def load_with_safety_copies(tables: Tables, uploads: DataFrame, backup_root: str) -> DataFrame:
    """Load the uploads into a copy of each hiring table, and leave the table itself as it was.

    Each table is backed up as ``<table>_before``, gets the rows of its uploads, is backed up as
    ``<table>_after`` and restored from the first backup.  The second one is restored as the new
    table ``<table>_copy``.  Returns the number of rows and of different rows of all six tables.
    """
    counts = []
    for table in HIRING_TABLES:
        copy = f"{table}_copy"
        backup_table(tables, table, backup_root, f"{table}_before")
        append_uploads(tables, table, uploads)
        backup_table(tables, table, backup_root, f"{table}_after")
        restore_table(tables, table, backup_root, f"{table}_before")
        restore_table(tables, copy, backup_root, f"{table}_after")
        counts += [row_counts(tables.read(t), t) for t in (table, copy)]
    return reduce(DataFrame.unionByName, counts)
