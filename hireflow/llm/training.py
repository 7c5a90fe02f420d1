"""Small classifiers over texts: a bounded labelled sample, a logistic fit and scoring in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hireflow.llm.words import slices, text_bytes

SAMPLE_ROWS = 6000  # labelled texts that a classifier learns from at most
SAMPLE_BYTES = 1 << 16  # longer texts are not learned from; they are scored like all others


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, target: str, usable: Column) -> tuple[list[bytes], np.ndarray]:
    """Up to SAMPLE_ROWS texts with their 0/1 ``target``, the same ones whatever the partitions.

    Rows of ``labels`` without an id or a target are left out; an id labelled twice counts as 1 if
    any of its rows says so.
    """
    known = labels.filter(usable & F.col("doc_id").isNotNull() & F.col(target).isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max(target).alias("target"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    # The sample has a fixed number of rows, two integers each.
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") <= SAMPLE_BYTES).join(F.broadcast(sample), "doc_id")
    table = texts.select("text", "target").orderBy("doc_id", "text").limit(SAMPLE_ROWS).toArrow()
    return text_bytes(table.column("text").combine_chunks()), table.column("target").to_numpy().astype(np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on a few columns, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(25):
        p = sigmoid(x @ w)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def with_columns(docs: DataFrame, columns: dict[str, pa.DataType], values: Callable[[list[bytes]], list[pa.Array]]) -> DataFrame:
    """``docs`` with columns computed from whole texts, a bounded slice at a time.

    A column of ``docs`` that has one of the names is replaced.
    """
    docs = docs.drop(*columns)

    def add(batches):
        for batch, texts in slices(batches):
            new = [x.cast(kind) for x, kind in zip(values(texts), columns.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *columns])

    kinds = {pa.float64(): T.DoubleType(), pa.int64(): T.LongType()}
    schema = T.StructType([*docs.schema.fields, *(T.StructField(k, kinds[v]) for k, v in columns.items())])
    return docs.mapInArrow(add, schema)
