"""Per-batch output folders that make ``foreachBatch`` sinks idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "batch"


class BatchOutput:
    """Named outputs under one root; each micro-batch writes ``<root>/<name>/batch=<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write (or rewrite, on replay) one batch's rows of output ``name``."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{BATCH_COLUMN}={batch_id}")

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """All batches of output ``name`` (optionally only those before a batch id)."""
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        try:
            df = self.spark.read.schema(full).parquet(self.path(name))
        except Exception as e:  # no batch written yet
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            return self.spark.createDataFrame([], full)
        if before is not None:
            df = df.where(df[BATCH_COLUMN] < before)
        return df
