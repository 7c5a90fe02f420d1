"""Vectors compressed to one byte a part, with exact integer codebooks (product quantisation).

Every vector is scaled to integers and cut into equal parts; each part is replaced by the number of
the nearest entry in the codebook of its position.  Finding that entry costs most, and the LAESA
method saves most of it: the distances from all parts to a few fixed pivots are computed once.  In
each round, the codebooks move but the pivots stay, and by the triangle inequality the difference
between part-to-pivot and entry-to-pivot distance bounds the part-to-entry distance from below.
Entries are tried in the order of these bounds until none left can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.llm.storage import scratch, stored

SCALE = 256
LIMIT = 1 << 27  # larger integers count as this, so that squared distances fit in 64 bits
PIVOTS = 4


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and those of ``b``."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Entries that lie far apart: each next one is the farthest from those before."""
    far, chosen = _squares(entries, entries), [0]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(far[:, chosen].min(axis=1).argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (of equally near ones the first) and its squared distance.

    ``to_pivots`` has the squared distances from parts to pivots.
    """
    part_pivot, entry_pivot = np.sqrt(to_pivots.astype(float)), np.sqrt(_squares(entries, pivots).astype(float))
    bound = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(part_pivot[:, p, None] - entry_pivot[None, :, p]), out=bound)
    # Rounding may lift a bound above the distance by a tiny part of the distances it comes from.
    slack = 1e-12 * max(part_pivot.max(initial=0), entry_pivot.max(initial=0))
    bound = np.maximum(bound - slack, 0) ** 2 * (1 - 1e-12)
    found, least = np.zeros(len(parts), int), np.full(len(parts), np.iinfo(np.int64).max)
    left = np.arange(len(parts))
    while left.size:
        entry = bound[left].argmin(axis=1)
        possible = bound[left, entry] <= least[left]
        left, entry = left[possible], entry[possible]
        distance = ((parts[left] - entries[entry]) ** 2).sum(axis=1)
        nearer = (distance < least[left]) | ((distance == least[left]) & (entry < found[left]))
        found[left[nearer]], least[left[nearer]] = entry[nearer], distance[nearer]
        bound[left, entry] = np.inf
    return found, least


def _matrix(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape).astype(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    flat = values.reshape(len(values), -1)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], flat.ravel())


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    parts, _, width = pivots.shape

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), parts, width)
            far = np.stack([_squares(x[:, p], pivots[p]) for p in range(parts)], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(far)], [*batch.schema.names, "to_pivots"])

    return vectors.mapInArrow(measure, f"{_ddl(vectors)}, to_pivots array<long>")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of a batch, the entry of each, and their squared distances."""
    parts, _, width = codebooks.shape
    x, far = _matrix(batch.column("x"), parts, width), _matrix(batch.column("to_pivots"), parts, pivots.shape[1])
    found = [nearest(x[:, p], far[:, p], codebooks[p], pivots[p]) for p in range(parts)]
    return x, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _moved(vectors: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of the parts assigned to them, rounded down; unused ones stay."""
    parts, entries, width = codebooks.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            x, found, _ = _assigned(batch, codebooks, pivots)
            for p in range(parts):
                np.add.at(sums[p, :, :width], found[:, p], x[:, p])
                sums[p, :, width] += np.bincount(found[:, p], minlength=entries)
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    # At most one row for each component of the codebooks.
    for place, value in vectors.select("x", "to_pivots").mapInArrow(total, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = value
    sums = sums.reshape(parts, entries, width + 1)
    n = sums[:, :, width:]
    return np.where(n > 0, sums[:, :, :width] // np.maximum(n, 1), codebooks)


def _whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * SCALE))).cast("int"))


def compressed(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (vec_id, embedding, label) and the codebooks to read them with.

    The codes have vec_id, label, code (the entry of each part, from 0) and error (the squared distance
    between the scaled vector and what its code stands for).  The codebooks are an array of parts x
    entries x components; they start as the parts of the vectors with the smallest ids.

    Vectors that are NULL, empty or hold a NULL or non-finite component are left out, as are those of
    another length than the vector with the smallest id.  Repeated rows each get a code.  Components
    beyond 524,288 count as that.  ``parts`` must divide the length.  Without vectors there are no
    codes, and the codebooks are empty.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter((F.size("embedding") > 0) & finite).select("vec_id", "label", _whole_numbers(F.col("embedding")).alias("x"))
    first = usable.orderBy("vec_id", "x").limit(entries).collect()
    if not first:
        empty = usable.sparkSession.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, label {vectors.schema['label'].dataType.simpleString()}, code array<int>, error long")
        return empty, np.zeros((parts, 0, 0), np.int64)
    length = len(first[0]["x"])
    usable = usable.filter(F.size("x") == length)
    if any(len(r["x"]) != length for r in first):
        first = usable.orderBy("vec_id", "x").limit(entries).collect()
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    codebooks = np.array([r["x"] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    pivots = np.stack([choose_pivots(book) for book in codebooks])

    with scratch(vectors.sparkSession) as keep:
        measured = stored(_with_pivot_distances(usable, pivots), "measured")
        for _ in range(rounds):
            codebooks = _moved(measured, codebooks, pivots)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, found, distance = _assigned(batch, codebooks, pivots)
                columns = [batch.column("vec_id"), batch.column("label"), _lists(found.astype(np.int32)), pa.array(distance.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

        types = _ddl(measured.select("vec_id", "label"))
        return keep(measured.mapInArrow(encode, f"{types}, code array<int>, error long"), "codes"), codebooks


def code_digests(vectors: DataFrame) -> DataFrame:
    """Codes as text of two hexadecimal digits a part, with the error of all vectors that share the label.

    Returns vec_id, code, error, label_error (vectors without a label count together) and
    codebooks_sha256 (of all components of the codebooks, joined by commas).
    """
    codes, codebooks = compressed(vectors)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = F.lit(hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest())
    text = F.array_join(F.transform("code", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", text.alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))
