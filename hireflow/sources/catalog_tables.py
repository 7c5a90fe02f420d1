"""Tables found by name in the session's catalog, with the same operations as a folder of tables.

Appends, backups and restores therefore work on any table that Spark's catalog knows: managed or
external, in the session's own catalog or in a shared metastore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quoted(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def _save(df: DataFrame, full_name: str) -> None:
    df.write.mode("errorifexists").option("compression", "zstd").saveAsTable(full_name)


class CatalogTables:
    """The tables of one catalog database (by default the session's current one)."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database or spark.catalog.currentDatabase()

    def full_name(self, name: str) -> str:
        return f"{_quoted(self.database)}.{_quoted(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def _existing(self, name: str) -> str:
        if not self.exists(name):
            raise LookupError(f"no table {name!r} in database {self.database!r}")
        return self.full_name(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._existing(name))

    def create(self, name: str, df: DataFrame) -> None:
        """Create a table that must not exist yet."""
        _save(df, self.full_name(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows, keeping the old ones; the table must exist.

        Columns are matched by name to the table's schema and take its types.  A number that
        does not fit fails the append.
        """
        schema = self.read(name).schema
        df.select(*schema.names).to(schema).write.insertInto(self.full_name(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's rows; a failed write leaves the old table as it was.

        The new rows are saved as a table of their own, which then takes the name.  The old table
        stays in the database as ``<name>_replaced_<run>``.  A missing table is created.  The new
        rows' schema wins.
        """
        run = uuid.uuid4().hex[:12]
        staging = self.full_name(f"{name}_staging_{run}")
        try:
            _save(df, staging)
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging}")
            raise
        if not self.exists(name):
            self._rename(staging, self.full_name(name))
            return
        kept = self.full_name(f"{name}_replaced_{run}")
        self._rename(self.full_name(name), kept)
        try:
            self._rename(staging, self.full_name(name))
        except Exception:
            self._rename(kept, self.full_name(name))
            raise

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
