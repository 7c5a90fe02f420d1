"""Backups of whole tables to Avro, and restores from them.

A backup holds every row of a table as a bag, under the table's own column
names and types, unless strict mode asks for the registered record schema
(all fields non-NULL, integers 32-bit), in which case any violating row fails
the whole backup before it replaces an older one.  Both directions are a
single scan-and-write job followed by a folder swap; no rows pass through
the Spark driver.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.functions.names import check_backup_name
from hireflow.operators.multiset import multiset_diff
from hireflow.schemas import TABLE_SCHEMAS, conform_strict
from hireflow.sources.avro import read_avro_backup, write_avro_backup
from hireflow.sources.catalog_tables import CatalogTables
from hireflow.sources.table_store import TableStore

HIRING_TABLES = ("hired_employees", "departments", "jobs")


def backup_table(
    store: TableStore | CatalogTables, table: str, backup_root: str, name: str, strict: bool = False
) -> DataFrame:
    """Back up ``table`` as ``name`` and return the backup read back.

    An unsafe name is refused before any I/O.  In strict mode the registered
    schema of the table is enforced inside the write job.
    """
    check_backup_name(name)
    df = store.read(table)
    if strict:
        schema = TABLE_SCHEMAS.get(table)
        if schema is None:
            raise ValueError(f"no registered record schema for table {table!r}")
        df = conform_strict(df, schema)
    write_avro_backup(df, backup_root, name, record_name=table)
    return read_avro_backup(store.spark, backup_root, name)


def restore_table(store: TableStore | CatalogTables, table: str, backup_root: str, name: str) -> DataFrame:
    """Replace ``table`` with the rows of backup ``name`` and return the table.

    A missing, unreadable or unsafely named backup raises before the live
    table is touched.  The backup's schema wins and a missing table is created.
    """
    check_backup_name(name)
    rows = read_avro_backup(store.spark, backup_root, name)
    store.replace(table, rows)
    return store.read(table)


def dated_backup_name(table: str, day: _dt.date) -> str:
    return f"{table}_{day:%Y%m%d}"


def backup_all_tables(store: TableStore, backup_root: str, day: _dt.date) -> DataFrame:
    """Back up the three hiring tables as ``<table>_<yyyymmdd>`` and count each backup's rows.

    Backups are written one after another; if one fails, those already
    written stay valid and the error is raised.
    """
    counts = []
    for table in HIRING_TABLES:
        back = backup_table(store, table, backup_root, dated_backup_name(table, day))
        counts.append(back.agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def backup_roundtrip_diff(store: TableStore, table: str, backup_root: str, name: str, restored_table: str) -> DataFrame:
    """Back up ``table``, restore it into ``restored_table`` and list rows whose copies differ."""
    backup_table(store, table, backup_root, name)
    restored = restore_table(store, restored_table, backup_root, name)
    live = store.read(table)
    return multiset_diff(live, restored.select(*live.columns), "table", "backup")
