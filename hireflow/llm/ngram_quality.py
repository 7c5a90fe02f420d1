"""Quality rules: counts of words, symbols and repetition, and a regression on hashed n-grams.

The counts decide what fails outright.  The rest is judged by a logistic regression on the
relative frequencies of hashed words and of hashed character triples, calibrated on rows that it has not
learned from, against a fixed threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.training import fold, labelled_texts, logistic, sigmoid, with_columns
from hireflow.llm.words import Words, mix, split_words, windows

BITS = 11  # buckets for words, and as many for character triples
FOLDS = 4
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SPACES = b" \t\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_counts(texts: list[bytes], w: Words) -> list[np.ndarray]:
    """The columns of COUNTS for each text."""
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    inside = np.zeros(len(w.data) + 1, dtype=np.int8)
    inside[w.starts] += 1
    inside[w.ends] -= 1
    characters = (w.data & 0xC0) != 0x80

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])

    triples = windows(w.hashes, 3)
    repeated = np.zeros(len(texts), dtype=np.int64)
    lines = np.zeros(len(texts), dtype=np.int64)
    for k, text in enumerate(texts):
        a, b = w.first[k], w.first[k + 1]
        if b - a > 3:
            _, which, count = np.unique(triples[a : b - 2], return_inverse=True, return_counts=True)
            again = count[which] > 1
            hit = np.zeros(b - a, dtype=bool)
            for j in range(3):
                hit[j : j + len(again)] |= again
            repeated[k] = hit.sum()
        with_words = [x for x in text.split(b"\n") if x.strip(SPACES)]
        lines[k] = len(with_words) - len(set(with_words))
    return [np.diff(w.first), total(np.cumsum(inside[:-1]).astype(bool) & characters), total(SYMBOLS[w.data]), lines, repeated]


def _buckets(texts: list[bytes], w: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words and for character triples: the bucket of each, and where each text's begin."""
    data = np.concatenate([w.data, w.data[:2]]).astype(np.uint32)
    triples = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(0x9E3779B1)
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return [((w.hashes >> np.uint64(64 - BITS)).astype(np.int64), w.first), ((triples >> np.uint32(32 - BITS)).astype(np.int64), ends)]


class Regression:
    """Weights for the share that each bucket has of a text's n-grams."""

    def __init__(self, texts: list[bytes], y: np.ndarray, steps: int = 200):
        x = np.zeros((len(texts), 2 << BITS), dtype=np.float32)
        for k, text in enumerate(texts):
            for j, (bucket, _) in enumerate(_buckets([text], split_words([text]))):
                if len(bucket):
                    x[k, j << BITS : (j + 1) << BITS] = np.sqrt(np.bincount(bucket, minlength=1 << BITS) / len(bucket))
        held = np.arange(len(x)) % 4 == 3
        mean, scale = x.mean(axis=0), x.std(axis=0) + np.float32(0.01)
        x -= mean
        x /= scale
        w, m, v = (np.zeros(x.shape[1], dtype=np.float32) for _ in range(3))
        a, b = x[~held], y[~held].astype(np.float32)
        for t in range(1, steps + 1):
            g = a.T @ (sigmoid(a @ w + np.log((b.mean() + 1e-3) / (1.001 - b.mean()))) - b).astype(np.float32) / len(a) + np.float32(1e-3) * w
            m += np.float32(0.1) * (g - m)
            v += np.float32(0.01) * (g * g - v)
            w -= np.float32(0.01) * (m / np.float32(1 - 0.9**t)) / (np.sqrt(v / np.float32(1 - 0.99**t)) + np.float32(1e-8))
        self.slope, self.intercept = logistic((x[held] @ w)[:, None], y[held], penalty=1e-2)
        self.weights = (w / scale).astype(np.float64)
        self.offset = float(mean @ self.weights)

    def probability(self, texts: list[bytes], w: Words) -> np.ndarray:
        z = np.full(len(texts), -self.offset)
        for j, (bucket, first) in enumerate(_buckets(texts, w)):
            own = self.weights[j << BITS : (j + 1) << BITS]
            for k in np.flatnonzero(np.diff(first)):
                count = np.bincount(bucket[first[k] : first[k + 1]])
                z[k] += np.sqrt(count / (first[k + 1] - first[k])) @ own[: len(count)]
        return sigmoid(self.slope * z + self.intercept)


def quality_rules(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (doc_id, text).

    Returns doc_id; n_words; word_chars (characters in words); n_symbols (characters of
    ``#*$%&|<>``); n_dup_lines (lines with a word that equal an earlier line); n_repeat_words
    (words in three-word windows that the text holds twice or more); base_failed (under 50 words,
    or more than half of them repeated); kept (not base_failed, and the regression's
    probability is at least ``threshold``); score (that probability).

    The regression learns from ``labels`` (doc_id, quality) outside a held-out quarter of the
    documents, from at most ``training.SAMPLE_ROWS`` rows.  Without labels of both kinds it keeps
    everything that does not fail.  A NULL text has no words.
    """
    texts, good = labelled_texts(docs, labels, "quality", fold(F.col("doc_id"), FOLDS) != 2)
    model = Regression(texts, good) if len(good) >= 20 and len(set(good)) == 2 else None

    def values(texts: list[bytes]) -> list[pa.Array]:
        w = split_words(texts)
        score = model.probability(texts, w) if model else np.ones(len(texts))
        return [pa.array(x) for x in (*base_counts(texts, w), score)]

    rows = with_columns(docs.select("doc_id", "text"), {**dict.fromkeys(COUNTS, pa.int64()), "score": pa.float64()}, values)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score")
