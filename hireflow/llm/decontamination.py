"""Benchmark passages found in documents: which words of a document lie in a window of an item.

A window is a run of item words.  To hold it, a document must hold all of its short shingles, so
the one that is rarest in the documents (its prefix) is enough to find candidates.  Documents
send only the places where a prefix occurs, with the words around them.  The join compares the
whole window at the only position where it can lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.histogram import histogram, marked, marks
from hireflow.llm.storage import scratch, stored, text_id
from hireflow.llm.words import NOT_ALPHANUMERIC, slices, split_words, windows

SHINGLE = 4  # words of a prefix; shorter items use all their words
RANK_BITS = 20
PREFIX_BITS = 25  # bins of the filter that picks places in documents


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _item_windows(items: DataFrame, size: int, counts) -> DataFrame:
    """(item_id, words, prefix, at): each distinct window of each item, with its rarest shingle and that one's place."""

    def cut(batches):
        for batch, texts in slices(batches):
            w = split_words(texts, NOT_ALPHANUMERIC, lower=True)
            ids, found, prefix, places = [], [], [], []
            for item, a, b in zip(batch.column("item_id").to_pylist(), w.first[:-1], w.first[1:], strict=True):
                words = w.hashes[a:b]
                long, short = min(size, len(words)), min(SHINGLE, len(words))
                if not long:
                    continue
                shingles = windows(words, short)
                rank = counts.value[shingles >> np.uint64(64 - RANK_BITS)]
                for k in range(len(words) - long + 1):
                    at = int(np.argmin(rank[k : k + long - short + 1]))
                    ids.append(item)
                    found.append(words[k : k + long])
                    prefix.append(shingles[k + at])
                    places.append(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), _lists(found), pa.array(np.array(prefix, dtype=np.uint64).view(np.int64)), pa.array(places, pa.int32())],
                names=["item_id", "words", "prefix", "at"],
            )

    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(cut, "item_id string, words array<long>, prefix long, at int").distinct()


def _places(docs: DataFrame, size: int, lengths: list[int], bins) -> DataFrame:
    """For each document its number of words and the places where a prefix may occur."""
    before, after = size - 1, size

    def find(batches):
        for batch, texts in slices(batches):
            w = split_words(texts, NOT_ALPHANUMERIC, lower=True)
            hits = []
            for n in lengths:
                shingles = windows(w.hashes, n)
                at = np.flatnonzero(marked(bins.value, shingles))
                last = w.first[np.searchsorted(w.first, at, side="right")]
                at = at[at + n <= last]
                hits.append((at, shingles[at]))
            at, prefix = (np.concatenate(x) for x in zip(*hits, strict=True))
            order = np.argsort(at, kind="stable")
            at, prefix = at[order], prefix[order]
            text = np.searchsorted(w.first, at, side="right") - 1
            near = at[:, None] + np.arange(-before, after)
            outside = (near < w.first[text][:, None]) | (near >= w.first[text + 1][:, None])
            around = w.hashes[np.clip(near, 0, max(0, len(w.hashes) - 1))] if len(at) else np.zeros((0, before + after), np.uint64)
            around[outside] = 0
            place = pa.StructArray.from_arrays(
                [
                    pa.array(prefix.view(np.int64)),
                    pa.array(at - w.first[text], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * (before + after), pa.int32()), pa.array(around.reshape(-1).view(np.int64))),
                ],
                names=["prefix", "place", "near"],
            )
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(np.diff(w.first), pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), place)],
                names=["doc_id", "text_id", "n_words", "places"],
            )

    schema = "doc_id long, text_id binary, n_words long, places array<struct<prefix: long, place: long, near: array<long>>>"
    return docs.select("doc_id", "text", text_id(F.col("text")).alias("text_id")).mapInArrow(find, schema)


def contamination(docs: DataFrame, items: DataFrame, size: int = 13, one_in: int = 20) -> DataFrame:
    """How much of each document is benchmark text.

    Words are runs of ASCII digits, letters (compared in lower case) and non-ASCII characters.  A
    window is ``size`` neighbouring words of an item, or all words of a shorter one.  A document
    word is hit when it lies in an occurrence of a window.

    Returns for each row of ``docs`` (doc_id, text): doc_id, n_words, n_hit, n_items (items with an
    occurring window), items_sha256 (hex digest of their ids, sorted as strings and joined by
    commas), contaminated (any word is hit, and at least one in ``one_in``) and text_id.  NULL texts have no
    words; items without words occur nowhere; an item without an id counts in n_hit only.
    Repeated rows are judged one by one.
    """
    with scratch(docs.sparkSession) as keep:
        context = docs.sparkSession.sparkContext

        def shingles(batches):
            for _, texts in slices(batches):
                yield windows(split_words(texts, NOT_ALPHANUMERIC, lower=True).hashes, SHINGLE)

        counts = context.broadcast(histogram(docs.select("text"), RANK_BITS, shingles))
        found = stored(_item_windows(items, size, counts), "windows")
        lengths = sorted(r[0] for r in found.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect())

        def prefixes(batches):
            for batch in batches:
                yield batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)

        bins = context.broadcast(marks(found.select("prefix"), PREFIX_BITS, prefixes))
        rows = _places(docs, size, lengths or [SHINGLE], bins).withColumn("row", F.monotonically_increasing_id())
        rows = stored(rows, "places")  # the row numbers hold once they are written

        places = rows.filter(F.size("places") > 0).select("row", F.inline("places"))
        begin, length = F.col("place") - F.col("at"), F.size("words")
        same = F.slice("near", F.lit(size) - F.col("at"), length) == F.col("words")
        hits = places.join(found, "prefix").filter((begin >= 0) & same).select("row", "item_id", begin.alias("begin"), length.alias("length"))
        hits = stored(hits.distinct(), "hits")
        words = hits.select("row", F.explode(F.sequence("begin", F.col("begin") + F.col("length") - 1)).alias("word")).distinct()
        by_row = words.groupBy("row").agg(F.count("*").alias("n_hit"))
        named = hits.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("ids"))
        found = stored(by_row.join(named, "row"), "found")
        n_hit = F.coalesce("n_hit", F.lit(0))
        ids = F.coalesce("ids", F.array().cast("array<string>"))
        result = rows.select("row", "doc_id", "text_id", "n_words").join(found, "row", "left").select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
            "text_id",
        )
        return keep(result, "contamination")
