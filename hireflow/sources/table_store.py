"""A folder of Parquet tables that can be appended to and replaced safely.

Each table lives at ``<root>/<name>.parquet``.  Appends add files through
Spark's job commit, so a failed append leaves the table as it was.  A
replace writes the new rows to a staging folder first and then swaps
folders with two renames; the previous rows are kept under
``<root>/_replaced/`` so that nothing is lost if a swap is interrupted.

A store may rest on a *base* folder of tables that it only reads.  Such a
table is its base files plus the rows appended here, kept under
``<root>/_added/``, so an append to a large table writes the new rows only.
The first replace makes the table independent of its base.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hireflow.session import table_path


class HadoopFiles:
    """Renames and existence checks on the cluster file system of a path."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def names(self, path: str) -> list[str]:
        """Names of the files and folders in ``path``; none if it does not exist."""
        p, fs = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def make_dir(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)

    def rename(self, src: str, dst: str) -> None:
        s, fs = self._fs(src)
        d = self._Path(dst)
        fs.mkdirs(d.getParent())
        if not fs.rename(s, d):
            raise OSError(f"could not rename {src} to {dst}")

    def delete_own(self, path: str) -> None:
        """Delete a folder this process created in the current run."""
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)


class TableStore:
    """Named Parquet tables under one root folder, optionally on top of tables in ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.files = HadoopFiles(spark)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def _own_mark(self, name: str) -> str:
        """Exists once a table has been replaced, so that an interrupted swap never shows the base again."""
        return f"{self.root}/_own/{name}"

    def _rests_on_base(self, name: str) -> bool:
        if self.base is None or self.files.exists(self.path(name)) or self.files.exists(self._own_mark(name)):
            return False
        return self.files.exists(table_path(self.base, name))

    def _added(self, name: str) -> str:
        return table_path(f"{self.root}/_added", name)

    def exists(self, name: str) -> bool:
        return self.files.exists(self.path(name)) or self._rests_on_base(name)

    def read(self, name: str) -> DataFrame:
        if not self._rests_on_base(name):
            return self.spark.read.parquet(self.path(name))
        given = self.spark.read.parquet(table_path(self.base, name))
        if not self.files.exists(self._added(name)):
            return given
        return self.spark.read.schema(given.schema).parquet(table_path(self.base, name), self._added(name))

    def create(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Create a table that must not exist yet, with one folder for each value of ``partition_by``."""
        if self._rests_on_base(name):
            raise FileExistsError(f"table {name!r} exists under {self.base}")
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows, keeping the old ones; the table must exist.

        Columns are matched by name to the table's schema and take its types.  A number that
        does not fit fails the append.
        """
        if not self.exists(name):
            raise FileNotFoundError(f"no table {name!r} under {self.root}")
        schema = self.read(name).schema
        path = self._added(name) if self._rests_on_base(name) else self.path(name)
        df.select(*schema.names).to(schema).write.mode("append").parquet(path)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's rows; a failed write leaves the old table readable.

        A missing table is created.  The new rows' schema wins.
        """
        run = uuid.uuid4().hex[:12]
        staging = f"{self.root}/_staging/{name}-{run}"
        try:
            df.write.mode("errorifexists").parquet(staging)
        except Exception:
            self.files.delete_own(staging)
            raise
        live = self.path(name)
        if self.files.exists(live):
            self.files.make_dir(self._own_mark(name))
            kept = f"{self.root}/_replaced/{name}-{run}"
            self.files.rename(live, kept)
            try:
                self.files.rename(staging, live)
            except Exception:
                self.files.rename(kept, live)
                raise
        else:
            self.files.rename(staging, live)


def publish_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> TableStore:
    """Write several tables as the new ``folder``, which appears only once all of them are complete.

    A failed write leaves nothing behind, and readers never see some of the tables without the others.
    """
    files = HadoopFiles(spark)
    if files.exists(folder):
        raise FileExistsError(f"{folder} exists")
    staging = TableStore(spark, f"{folder.rstrip('/')}-staging-{uuid.uuid4().hex[:12]}")
    try:
        for name, df in tables.items():
            staging.create(name, df)
        files.rename(staging.root, folder)
    except Exception:
        files.delete_own(staging.root)
        raise
    return TableStore(spark, folder)
