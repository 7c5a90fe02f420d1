"""Writing intermediate tables to the shared folder, so that lost executors do not cost the whole lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.session import new_work_dir, table_path


_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared root, and read back."""
    root, path = _scratch.get(), new_work_dir(df.sparkSession, label)
    return _written(df, f"{root}/{path.rpartition('/')[2]}" if root else path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Within the block, ``stored`` writes to a new folder that is removed at the end.

    The function that the block gets writes a table that stays, or that stays until an enclosing
    block ends.
    """
    outer, root = _scratch.get(), new_work_dir(spark, "scratch")
    token = _scratch.set(root)

    def keep(df: DataFrame, label: str) -> DataFrame:
        path = new_work_dir(spark, label)
        return _written(df, f"{outer}/{path.rpartition('/')[2]}" if outer else path)

    try:
        yield keep
    finally:
        _scratch.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_id(text: Column) -> Column:
    """128 bits that stand for a text in joins; NULL counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))
