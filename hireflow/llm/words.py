"""Words of whole Arrow batches as 64-bit hashes, computed with numpy.

A text's UTF-8 bytes are cut at ASCII separators.  A word's hash is a polynomial
over random byte values, taken from running sums, so a batch needs a few passes over its
bytes and no Python loop over words.  Two different words share a hash with a probability of
about 2**-55.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = bytes([*range(0x09, 0x0E), 0x20])
# Everything in ASCII but digits and letters; letters are compared in lower case.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

BLOCK = 1 << 20  # bytes hashed at a time; longer words are hashed by themselves
SLICE = 4 << 20  # bytes of text handled at a time


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

_BASE = 0xD6E8FEB86659FD93
_powers: list[np.ndarray] = []


def _tables() -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, made once per process."""
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(BLOCK + 1, base, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


class Words(NamedTuple):
    data: np.ndarray  # the bytes of all texts, each followed by a line break
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # text k has the words first[k] to first[k + 1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash for each span of ``data``; the spans are in order and do not overlap."""
    power, inverse = _tables()
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + BLOCK, side="right"))
        if j <= i:
            word = values[data[base : ends[i]]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        part = values[data[base : ends[j - 1]]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * power[: len(part)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix(out ^ (ends - starts).astype(np.uint64))


def split_words(texts: list[bytes], separators: bytes = SPACE, lower: bool = False) -> Words:
    """The words of each text: runs of bytes that are no separators."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    is_separator = np.zeros(256, dtype=bool)
    is_separator[list(separators)] = True
    outside = is_separator[data]
    edges = np.flatnonzero(outside[1:] != outside[:-1]) + 1
    if not outside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    return Words(data, starts, ends, hash_spans(data, starts, ends, LOWER_VALUES if lower else BYTE_VALUES), first)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words; texts are not kept apart."""
    out = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + len(out)]
    return mix(out ^ np.uint64(size))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; NULL counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Pieces of the batches with at most ``most`` bytes of text, or one row each; memory stays bounded."""
    for batch in batches:
        texts = text_bytes(batch.column(column))
        start = size = 0
        for k, text in enumerate(texts):
            if size and size + len(text) > most:
                yield batch.slice(start, k - start), texts[start:k]
                start, size = k, 0
            size += len(text) + 1
        if start < len(texts):
            yield batch.slice(start), texts[start:]
