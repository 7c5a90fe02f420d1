"""Text quality from word vectors made by random indexing.

Every token has a fixed random vector with a few non-zero entries.  A token's word vector is
the sum of the random vectors of the tokens next to it, over the labelled texts.  A text is the
mean of its word vectors, and a network with one hidden layer turns it into a probability whose
temperature is set on rows that the network has not learned from.

Each word gives two tokens: the word itself and its form (kind of first, second and last
character, length, and whether it repeats the word before).  Forms have vectors even where the
words are new.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.training import fold, labelled_texts, sigmoid, with_columns
from hireflow.llm.words import mix, split_words

DIMENSIONS = 32
NON_ZERO = 4
WORD_BITS = 14  # words share 2**14 vectors
FORMS = 2048
HIDDEN = 24
PART = 100  # texts whose vectors are in memory at a time
FOLDS = 4

# Kinds of bytes: white space and control, lower-case letter, upper-case letter, digit, symbol, other.
_KIND = np.full(256, 5, dtype=np.int64)
_KIND[:33] = 0
_KIND[33:127] = 4
_KIND[48:58] = 3
_KIND[65:91] = 2
_KIND[97:123] = 1


def _kind(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The kind of the character that starts at a byte; capitals such as É count as upper case."""
    after = data[np.minimum(at + 1, len(data) - 1)]
    capital = (data[at] == 0xC3) & (after >= 0x80) & (after <= 0x9E)
    return np.where(capital, 2, np.where(data[at] == 0xC3, 1, _KIND[data[at]]))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the form of every word, and where each text's words begin."""
    w = split_words(texts)
    last = np.maximum(w.starts, w.ends - 1 - (w.data[w.ends - 1] >= 0x80))
    second = np.minimum(w.starts + 1 + (w.data[w.starts] >= 0xC0), w.ends - 1)
    repeats = np.zeros(len(w.hashes), dtype=np.int64)
    repeats[1:] = w.hashes[1:] == w.hashes[:-1]
    length = np.minimum(w.ends - w.starts, 21) // 3
    form = (((_kind(w.data, w.starts) * 6 + _kind(w.data, second)) * 6 + _kind(w.data, last)) * 8 + length)
    form = np.where(repeats == 1, FORMS - 1, form)
    return (w.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), form, w.first


def index_vectors(count: int, seed: int) -> np.ndarray:
    """A sparse random vector of ones and minus ones for each of ``count`` tokens."""
    keys = mix(np.arange(count * NON_ZERO, dtype=np.uint64) + np.uint64(seed << 32)).reshape(count, NON_ZERO)
    out = np.zeros((count, DIMENSIONS), dtype=np.float32)
    sign = np.where(keys & np.uint64(1), 1, -1)
    for k in range(NON_ZERO):
        np.add.at(out, (np.arange(count), (keys[:, k] >> np.uint64(40)) % np.uint64(DIMENSIONS)), sign[:, k])
    return out


def word_vectors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of unit length for the word buckets and for the forms, from the forms and words beside them."""
    words, forms = index_vectors(1 << WORD_BITS, 1), index_vectors(FORMS, 2)
    sums = [np.zeros((len(table), DIMENSIONS)) for table in (words, forms)]
    for k in range(0, len(texts), PART):
        word, form, _ = tokens(texts[k : k + PART])
        near = words[word] + forms[form]
        context = np.zeros_like(near)
        context[1:] += near[:-1]
        context[:-1] += near[1:]
        for total, token in zip(sums, (word, form), strict=True):
            for j in range(DIMENSIONS):
                total[:, j] += np.bincount(token, context[:, j], len(total))
    # A vector of its own keeps apart tokens with the same neighbours.
    units = [total / np.maximum(1e-9, np.linalg.norm(total, axis=1, keepdims=True)) for total in sums]
    return tuple((unit + index_vectors(len(unit), 3) / 2).astype(np.float32) for unit in units)


def pooled(texts: list[bytes], vectors: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The mean word vector and the mean form vector of each text, and the logarithm of its length."""
    word, form, first = tokens(texts)
    n = np.diff(first)
    out = np.zeros((len(texts), 2 * DIMENSIONS + 1), dtype=np.float32)
    for k, (token, table) in enumerate(((word, vectors[0]), (form, vectors[1]))):
        for i in np.flatnonzero(n):
            counts = np.bincount(token[first[i] : first[i + 1]], minlength=0)
            used = np.flatnonzero(counts)
            out[i, k * DIMENSIONS : (k + 1) * DIMENSIONS] = counts[used] @ table[used] / n[i]
    out[:, -1] = np.log1p(n)
    return out


class Network:
    """Two layers on standardised inputs, fitted with Adam; ``temperature`` scales the output."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 600):
        held = np.arange(len(x)) % 5 == 4
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        rng = np.random.default_rng(7)
        n = x.shape[1]
        self.weights = [rng.normal(0, n**-0.5, (n, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        a, b = (x[~held] - self.mean) / self.scale, y[~held]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for t in range(1, steps + 1):
            pick = rng.integers(0, len(a), 512)
            for w, g, (m, v) in zip(self.weights, self._gradient(a[pick], b[pick]), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        z = self.logits(x[held])
        loss = {t: -np.log(np.where(y[held] == 1, sigmoid(z / t), sigmoid(-z / t)) + 1e-12).mean() for t in np.geomspace(0.3, 10, 60)}
        self.temperature = min(loss, key=loss.get)

    def _gradient(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.weights
        h = np.tanh(x @ w1 + b1)
        d = (sigmoid(h @ w2 + b2) - y) / len(x)
        back = np.outer(d, w2) * (1 - h * h)
        return [x.T @ back + 1e-4 * w1, back.sum(axis=0), h.T @ d + 1e-4 * w2, d.sum(keepdims=True)]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(x) / self.temperature)


def with_quality(docs: DataFrame, labels: DataFrame, column: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is of good quality.

    It is learned from ``labels`` (doc_id, quality), leaving out the held-out quarter of the
    documents, and at most ``training.SAMPLE_ROWS`` rows.  A NULL text scores like an empty one.
    Without labels of both kinds the share of good rows, or 0.5, is every score.
    """
    texts, good = labelled_texts(docs, labels, "quality", fold(F.col("doc_id"), FOLDS) != 2)
    if len(set(good)) < 2 or len(good) < 10:
        share = float(good.mean()) if len(good) else 0.5
        return with_columns(docs, {column: pa.float64()}, lambda texts: [pa.array([share] * len(texts))])
    vectors = word_vectors(texts)
    network = Network(np.concatenate([pooled(texts[k : k + PART], vectors) for k in range(0, len(texts), PART)]), good)
    tables = docs.sparkSession.sparkContext.broadcast(vectors)  # of fixed size
    return with_columns(docs, {column: pa.float64()}, lambda texts: [pa.array(network.probability(pooled(texts, tables.value)))])


def quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """For each row of ``docs``: doc_id, held_out (no label of it was used), score and predicted (1 from ``threshold`` up)."""
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == 2, F.lit(False))
    return with_quality(docs.select("doc_id", "text"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
