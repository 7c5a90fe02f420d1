"""Backups of a growing table that store only what was added since the last one.

Appends add files to a table and leave the others alone.  So a backup copies the files that no
earlier backup of its *chain* has, and a restore reads the chain up to the wanted backup.  If files
are gone, the table was replaced; the next backup then holds all rows and begins a new chain.

A backup exists once its entry is in the catalogue, which is written last.  One that failed before
leaves no trace that a restore would see.  Names cannot be used twice, as later backups may need the rows.
Like the other backups, this assumes one writer per table.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from hireflow.functions.names import check_backup_name
from hireflow.sources.avro import AVRO_CLASS, backup_path, write_avro_backup
from hireflow.sources.table_store import TableStore

CATALOGUE = "position long, name_file string, chain long, stored_rows long, files array<string>"


class IncrementalBackups:
    """The incremental backups of one table, under ``root``."""

    def __init__(self, store: TableStore, table: str, root: str):
        self.store, self.table, self.root = store, table, root.rstrip("/")
        self.spark = store.spark
        self._entries = f"{self.root}/_catalogue/{table}"
        self._known = [tuple(e) for e in self.catalogue().orderBy("position").collect()]  # one row for each backup

    def catalogue(self) -> DataFrame:
        """One row per backup, with the names of the table files that it holds."""
        if not self.store.files.exists(self._entries):
            return self.spark.createDataFrame([], CATALOGUE)
        return self.spark.read.schema(CATALOGUE).parquet(self._entries)

    def backup(self, name: str) -> None:
        """Store the rows added since the last backup as ``name``."""
        check_backup_name(name)
        if any(known == name for _, known, *_ in self._known):
            raise FileExistsError(f"a backup named {name!r} exists")
        now = self.store.read(self.table)
        files = {unquote(f) for f in now.inputFiles()}
        position = len(self._known)
        chain = self._known[-1][2] if self._known else position
        held = {f for _, _, own, _, stored in self._known if own == chain for f in stored}
        if not held <= files:
            chain, held = position, set()
        added = sorted(files - held)
        stored = 0
        if added:
            written = Observation()
            rows = self.spark.read.schema(now.schema).parquet(*added).observe(written, F.count("*").alias("rows"))
            write_avro_backup(rows, self.root, name, record_name=self.table)
            stored = written.get["rows"]
        else:
            write_avro_backup(now.limit(0), self.root, name, record_name=self.table)
        entry = (position, name, chain, stored, added)
        self.spark.createDataFrame([entry], CATALOGUE).coalesce(1).write.mode("append").parquet(self._entries)
        self._known.append(entry)

    def restore(self, name: str) -> DataFrame:
        """The rows of the whole table as they were when ``name`` was made."""
        found = self.catalogue().where(F.col("name_file") == name).first()
        if found is None:
            raise FileNotFoundError(f"no backup named {name!r} under {self.root}")
        parts = self.catalogue().where((F.col("chain") == found["chain"]) & (F.col("position") <= found["position"]))
        paths = [backup_path(self.root, p["name_file"]) for p in parts.select("name_file").collect()]
        return self.spark.read.format(AVRO_CLASS).load(paths)

    def sizes(self) -> DataFrame:
        """Per backup: name_file, the rows it stores and the rows that a restore of it gives."""
        upto = Window.partitionBy("chain").orderBy("position")
        return self.catalogue().select("name_file", "stored_rows", F.sum("stored_rows").over(upto).alias("restored_rows"))
