"""Summaries of fixed size over hashes of all rows, combined on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PART = 1 << 16  # bytes in a row of the exchange

Hashes = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def _rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(parts), pa.int32()), pa.array([x.tobytes() for x in parts.values()], pa.binary())],
        names=["part", "content"],
    )


def _combined(df: DataFrame, own: Callable[[Iterator[pa.RecordBatch]], np.ndarray], combine: np.ufunc, empty: np.ndarray) -> np.ndarray:
    """The arrays that each task makes of its rows, as one array.

    Tasks send their arrays in parts, and the tasks behind the exchange combine the parts as
    they come.  Only the finished array, whose size does not depend on the input, reaches the
    Spark driver.
    """
    dtype, step = empty.dtype, max(1, PART // empty.itemsize)

    def make(batches):
        found = own(batches)
        parts = {k: found[k * step : (k + 1) * step] for k in range(-(-len(found) // step))}
        yield _rows({k: part for k, part in parts.items() if part.any()})

    def merge(batches):
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                part = np.frombuffer(content, dtype=dtype)
                parts[k] = combine(parts[k], part) if k in parts else part
        yield _rows(parts)

    schema = "part int, content binary"
    out = empty.copy()
    for row in df.mapInArrow(make, schema).repartition("part").mapInArrow(merge, schema).collect():
        out[row.part * step : (row.part + 1) * step] = np.frombuffer(row.content, dtype=dtype)
    return out


def histogram(df: DataFrame, bits: int, hashes: Hashes) -> np.ndarray:
    """How many hashes fall in each of 2**bits bins, by their leading bits."""

    def own(batches):
        total = np.zeros(1 << bits, dtype=np.int64)
        for found in hashes(batches):
            total += np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        return total

    return _combined(df, own, np.add, np.zeros(1 << bits, dtype=np.int64))


def marks(df: DataFrame, bits: int, hashes: Hashes) -> np.ndarray:
    """A bit for each of 2**bits bins that holds a hash; read it with ``marked``."""

    def own(batches):
        hit = np.zeros(1 << bits, dtype=bool)
        for found in hashes(batches):
            hit[(found >> np.uint64(64 - bits)).astype(np.int64)] = True
        return np.packbits(hit)

    return _combined(df, own, np.bitwise_or, np.zeros(1 << bits >> 3, dtype=np.uint8))


def marked(bins: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes fall in a marked bin."""
    at = (hashes >> np.uint64(64 - (len(bins) * 8 - 1).bit_length())).astype(np.int64)
    return (bins[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
