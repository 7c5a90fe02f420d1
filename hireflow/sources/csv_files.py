"""Headerless CSV files appended to a table under its fixed schema.

Only files whose last extension is ``csv`` (any case) are read; the first
line is data; fields match the table's columns by position.  One malformed
line fails the whole batch, and because the check runs inside the write
job, the table is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hireflow.sources.catalog_tables import CatalogTables
from hireflow.sources.table_store import TableStore

CSV_FILE_GLOB = "*.[cC][sS][vV]"


def read_csv_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files by position under ``schema``; raise when no admitted file matches."""
    df = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", CSV_FILE_GLOB)
        .option("enforceSchema", "true")
        .csv(path)
    )
    if not df.inputFiles():
        raise FileNotFoundError(f"no CSV file found at {path}")
    return df


def append_csv(store: TableStore | CatalogTables, path: str, table: str) -> DataFrame:
    """Append the CSV files at ``path`` to ``table``; the file is loaded whole or not at all."""
    schema = store.read(table).schema
    batch = read_csv_batch(store.spark, path, schema)
    store.append(table, batch)
    return batch
