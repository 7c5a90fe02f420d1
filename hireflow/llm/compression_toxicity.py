"""Toxicity by compression: which of two dictionaries makes a text shorter?

One zstandard dictionary is made of ordinary text.  The other also holds the fragments that
toxic texts share and ordinary ones lack.  Each window of a text is compressed with both.
Where the second saves bytes, the window holds toxic material, whatever endings its words
have.  How many windows save how much is turned into a calibrated probability.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.training import fold, labelled_texts, logistic, sigmoid, with_columns

WINDOW = 64  # bytes; windows overlap so that no word is cut in both
OVERLAP = 12
FRAGMENT = 6  # bytes that tell toxic from ordinary text, and the shortest match of the compressor
ORDINARY_BYTES = 12_000
TOXIC_BYTES = 6_000
SAVED = np.arange(3, 11)  # bytes saved in a window, counted as features
FOLDS = 5

WORD = re.compile(rb"[^\x00-\x60\x7b-\x7f]+")
PARAMETERS = zstandard.ZstdCompressionParameters(
    window_log=15, hash_log=13, chain_log=14, search_log=6, min_match=FRAGMENT, target_length=32,
    strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_dict_id=0,
)


def _fragments(word: bytes) -> list[bytes]:
    return [word[k : k + FRAGMENT] for k in range(len(word) - FRAGMENT + 1)]


def dictionaries(texts: list[bytes], toxic: np.ndarray) -> tuple[bytes, bytes]:
    """The content of the ordinary and of the toxic dictionary."""
    words = [{b" " + w + b" " for w in WORD.findall(t.lower())} for t in texts]
    seen = {0: Counter(), 1: Counter()}
    for found, y in zip(words, toxic, strict=True):
        seen[int(y)].update({f for w in found for f in _fragments(w)})
    share = toxic.sum() / max(1, len(toxic) - toxic.sum())
    often = max(3, toxic.sum() // 60)
    telling = {f for f, n in seen[1].items() if n >= often and n >= 20 * share * (seen[0][f] + 1)}
    pieces: Counter = Counter()
    for found, y in zip(words, toxic, strict=True):
        for word in found if y else ():
            covered = bytearray(len(word))
            for k, fragment in enumerate(_fragments(word)):
                if fragment in telling:
                    covered[k : k + FRAGMENT] = word[k : k + FRAGMENT]
            pieces.update(bytes(p) for p in covered.split(b"\0") if p)
    # The most frequent pieces come last, nearest to the text, where matches cost least.
    told = b"\0".join(p for p, n in sorted(pieces.items(), key=lambda x: (x[1], x[0])) if n >= often)[-TOXIC_BYTES:]

    windows = [t.lower()[k : k + WINDOW] for t, y in zip(texts, toxic, strict=True) if not y for k in range(0, len(t), WINDOW)]
    every = max(1, len(windows) // 20_000)
    try:
        ordinary = zstandard.train_dictionary(ORDINARY_BYTES, windows[::every]).as_bytes()[600:]
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        ordinary = b"".join(windows)[-ORDINARY_BYTES:]
    ordinary = ordinary or b" " * 8
    return ordinary, ordinary + told


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=PARAMETERS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=PARAMETERS)


class Distances:
    """Compares texts with two dictionaries; each process makes its own compressors."""

    def __init__(self, contents: tuple[bytes, bytes]):
        self.contents = contents

    def __getstate__(self):
        return {"contents": self.contents}

    def features(self, texts: list[bytes]) -> np.ndarray:
        """For each text, how many windows save so many bytes, as logarithms, and the number of windows."""
        if not hasattr(self, "compress"):
            self.compress = [_compressor(c).compress for c in self.contents]
        ordinary, toxic = self.compress
        out = np.zeros((len(texts), len(SAVED) + 1))
        for k, text in enumerate(texts):
            low = text.lower()
            windows = [low[i : i + WINDOW + OVERLAP] for i in range(0, max(1, len(low)), WINDOW)]
            saved = np.fromiter((len(ordinary(w)) - len(toxic(w)) for w in windows), np.int64, len(windows))
            out[k, :-1] = (saved[:, None] >= SAVED).sum(axis=0)
            out[k, -1] = len(windows)
        return np.log1p(out)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each text is toxic, learned from ``labels`` (doc_id, toxic).

    Labels count only for documents outside the held-out fifth, and at most
    ``training.SAMPLE_ROWS`` of them.  The dictionaries are made from one half of these rows and
    the thresholds are calibrated on the other, whose text the dictionaries have not seen.

    Returns for each row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5
    up).  A NULL text scores like an empty one.  A NULL doc_id is never held out.  Without any
    labels all scores are 0.5.
    """
    held_out = fold(F.col("doc_id"), FOLDS) == 0
    texts, toxic = labelled_texts(docs, labels, "toxic", ~held_out)
    distances = Distances(dictionaries(texts[::2], toxic[::2]))
    weights = logistic(distances.features(texts[1::2]), toxic[1::2])

    def score(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array(sigmoid(distances.features(texts) @ weights[:-1] + weights[-1]))]

    scored = with_columns(docs.select("doc_id", "text"), {"score": pa.float64()}, score)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
