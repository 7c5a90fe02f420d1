"""Paragraphs that documents share, found with MinHash bands.

Repeated passages rarely begin and end at line breaks.  So a paragraph here is a run of words
between two local minima of a hash over word pairs: the words around a cut decide it, and a
passage is cut in the same places in every document that holds it.

Paragraphs with the same words are one class.  The shingle sets of classes that share a
MinHash band are first compared with a few leaders of the band, and links form clusters.  A band may
hold many unrelated classes, so those of different clusters that share a rare shingle are
compared as well: first with a few leaders of the shingle, which joins most clusters that belong
together, then all that are still apart.  One occurrence of each cluster stays, all others are marked for removal.

Most paragraphs occur once and meet nothing.  So the first pass over the texts keeps no more of a
paragraph than its name and bands; places are read from the texts once it is known which
paragraphs repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.llm.components import components
from hireflow.llm.histogram import histogram, marked, marks
from hireflow.llm.ngram_jaccard import RANK_BITS, across, candidates, crossing_pairs, crossing_tokens, leader_pairs, merged, size_band
from hireflow.llm.storage import scratch, stored
from hireflow.llm.words import mix, slices, split_words, windows

SIZE = 5  # words of a shingle; shorter paragraphs are left alone
REACH = 6  # words on either side that a cut depends on
LEADERS = 4  # of each band
WANTED_BITS = 24
SLICE = 1 << 20  # bytes of text handled at a time


def bands(percent: int, recall: float) -> int:
    """How many one-row bands find a pair of this similarity with this probability at least."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - percent / 100)))


def _paragraphs(texts: list[bytes]):
    """(word data, shingles, text, first word, end word, id) of all paragraphs with a shingle."""
    w = split_words(texts, lower=True)
    n = len(w.hashes)
    owner = np.repeat(np.arange(len(texts)), np.diff(w.first))
    # Texts are set apart by the largest value, so that no cut depends on another text.
    at = np.arange(n) + owner * REACH + REACH
    spaced = np.full(n + (len(texts) + 1) * REACH, np.iinfo(np.uint64).max, dtype=np.uint64)
    pairs = windows(w.hashes, 2)
    spaced[at[: len(pairs)]] = pairs
    ends = w.first[1:][np.diff(w.first) > 0] - 1
    spaced[at[ends]] = np.iinfo(np.uint64).max
    own = spaced[at]
    cut = np.ones(n, dtype=bool)
    for k in range(1, REACH + 1):
        cut &= (own < spaced[at - k]) & (own <= spaced[at + k])
    cut[w.first[:-1][np.diff(w.first) > 0]] = True
    first = np.flatnonzero(cut)
    end = np.append(first[1:], n)
    long = end - first >= SIZE
    first, end = first[long], end[long]
    order = np.arange(n, dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(w.hashes) * (order * np.uint64(2) + np.uint64(1)))])
    plain = np.concatenate([[np.uint64(0)], np.cumsum(mix(w.hashes))])
    # Words weighted by their place in the paragraph.
    name = sums[end] - sums[first] - np.uint64(2) * first.astype(np.uint64) * (plain[end] - plain[first])
    return w, windows(w.hashes, SIZE), owner[first] if n else first, first, end, mix(name ^ (end - first).astype(np.uint64))


def _sketches(docs: DataFrame, count: int) -> DataFrame:
    """(value, id, times) for each band of every paragraph; the last bits of a value tell the band."""
    bits = (count - 1).bit_length()

    def cut(batches):
        for _, texts in slices(batches, most=SLICE):
            _, grams, _, first, end, name = _paragraphs(texts)
            if not len(first):
                continue
            edges = np.column_stack([first, end - SIZE + 1]).reshape(-1)
            grams = np.append(grams, np.uint64(0))  # the last paragraph's end is an index, too
            name, where, times = np.unique(name, return_index=True, return_counts=True)
            for k in range(count):
                least = np.minimum.reduceat(mix(grams ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) % 2**64)), edges)[::2][where]
                value = (least >> np.uint64(bits) << np.uint64(bits)) | np.uint64(k)
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(name.view(np.int64)), pa.array(times)], names=["value", "id", "times"])

    return docs.select("text").mapInArrow(cut, "value long, id long, times long")


def _wanted(ids: DataFrame):
    """A filter of fixed size for paragraph names; it lets a few others through."""

    def hashes(batches):
        for batch in batches:
            yield mix(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))

    return ids.sparkSession.sparkContext.broadcast(marks(ids.select("id"), WANTED_BITS, hashes))


def _places(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Where the paragraphs of ``members`` (id, cluster_id) occur, read from the texts."""
    bins = _wanted(members)

    def find(batches):
        for batch, texts in slices(batches, most=SLICE):
            w, _, text, first, end, name = _paragraphs(texts)
            hit = marked(bins.value, mix(name)) if len(name) else np.zeros(0, bool)
            if not hit.any():
                continue
            text, first, end, name = text[hit], first[hit], end[hit], name[hit]
            letters = np.zeros(len(w.data) + 1, np.int64)
            np.cumsum((w.data & 0xC0) != 0x80, out=letters[1:])
            begin = np.cumsum([0, *(len(t) + 1 for t in texts)])[text]
            a, b = letters[w.starts[first]], letters[w.ends[end - 1]]
            columns = [name.view(np.int64), first - w.first[text], end - first, a - letters[begin], b - a]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(text)) for k in ("row", "doc_id")), *(pa.array(x.astype(np.int64)) for x in columns)],
                names=["row", "doc_id", "id", "word", "n_words", "start", "length"],
            )

    names = "row long, doc_id long, id long, word long, n_words long, start long, length long"
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(find, names)
    return rows.join(members, "id").drop("id")


def _shingles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, grams) of the wanted paragraphs, read from the texts again."""
    bins = _wanted(ids)

    def pick(batches):
        seen: set[int] = set()
        for _, texts in slices(batches, most=SLICE):
            w, grams, _, first, end, name = _paragraphs(texts)
            found = {}
            for k in np.flatnonzero(marked(bins.value, mix(name))):
                if int(name[k]) not in seen:
                    seen.add(int(name[k]))
                    found[int(name.view(np.int64)[k])] = np.unique(grams[first[k] : end[k] - SIZE + 1]).view(np.int64)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int64()), pa.array([x.tolist() for x in found.values()], pa.list_(pa.int64()))], names=["id", "grams"]
                )

    return docs.select("text").mapInArrow(pick, "id long, grams array<long>").join(ids, "id").dropDuplicates(["id"])


def _prefixes(grams: DataFrame, percent: int) -> DataFrame:
    """(id, n, at, token): the rarest shingles of each set, of which similar sets share one."""

    def hashes(batches):
        for batch in batches:
            yield batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64)

    counts = grams.sparkSession.sparkContext.broadcast(histogram(grams.select("grams"), RANK_BITS, hashes).clip(max=2**31 - 1).astype(np.int32))

    def rarest(batches):
        for batch in batches:
            sets = batch.column("grams")
            found = sets.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            n = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            owner = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((found, counts.value[found >> np.uint64(64 - RANK_BITS)], owner))
            at = np.arange(len(found)) - np.repeat(np.cumsum(n) - n, n)
            keep = at <= (n + (-percent * n // 100))[owner]
            columns = [batch.column("id").take(pa.array(owner[keep])), pa.array(n[owner[keep]]), pa.array(at[keep]), pa.array(found[order][keep].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "at", "token"])

    return grams.select("id", "grams").mapInArrow(rarest, "id long, n long, at long, token long")


def _similar(pairs: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` whose shingle sets are similar enough."""
    both = pairs.join(grams.toDF("a", "a_grams"), "a").join(grams.toDF("b", "b_grams"), "b")
    common = F.size(F.array_intersect("a_grams", "b_grams"))
    return both.filter(100 * common >= percent * (F.size("a_grams") + F.size("b_grams") - common)).select("a", "b")


def repeated_paragraphs(docs: DataFrame, percent: int = 80, recall: float = 0.95, least_words: int = 15) -> DataFrame:
    """Every occurrence of a paragraph that two or more documents share, in passages of some length.

    Two paragraphs belong together when the Jaccard similarity of their five-word shingles is
    ``percent`` hundredths or more, or when links join them through others.  Pairs of that
    similarity share a band with a probability of ``recall``; equal paragraphs always meet.  Shared
    paragraphs that follow each other form a passage.  One with fewer than ``least_words`` words
    (a greeting, a licence line) is left alone.  The words between a passage's ends and the cuts
    next to them belong to no shared paragraph; of shared passages of 51 words, 97 % keep 15 words.

    Returns doc_id, start and length (the span in characters of the text), n_words, passage_words,
    cluster_id, first_doc_id (the document whose occurrence stays) and removed (false for that occurrence).
    Documents that share nothing have no row, and so have texts without words or NULL texts.  Rows
    without a doc_id count as one document.
    """
    with scratch(docs.sparkSession) as keep:
        count = bands(percent, recall)
        with scratch(docs.sparkSession) as hold:
            sketches = stored(_sketches(docs, count), "sketches")
            shared = sketches.groupBy("value").agg(F.sum("times").alias("n")).filter("n > 1").select("value")
            met = stored(sketches.join(shared, "value"), "met")
            first_band = F.col("value").bitwiseAND((1 << (count - 1).bit_length()) - 1) == 0
            repeated = hold(met.filter(first_band).groupBy("id").agg(F.sum("times").alias("n")).filter("n > 1").select("id"), "repeated")
            picks = [F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(LEADERS)]
            leaders = met.groupBy("value").agg((F.min("id") < F.max("id")).alias("mixed"), F.array_distinct(F.array(*picks)).alias("leader"))
            leaders = stored(leaders.filter("mixed").select("value", F.explode("leader").alias("leader")), "leaders")
            pairs = met.join(leaders, "value").select("id", "leader").filter("id <> leader")
            pairs = hold(pairs.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct(), "pairs")

        with scratch(docs.sparkSession) as hold:
            wanted = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "wanted")
            grams = stored(_shingles(docs, wanted), "grams")
            links = stored(_similar(pairs, grams, percent), "links")
            labels = components(links)
            # All classes that share a band have their sets in ``grams``.
            tokens = stored(_prefixes(grams, percent).withColumn("band", size_band(percent)), "tokens")
            led = leader_pairs(crossing_tokens(tokens, labels).select("token", "band", "id", "n", "at"))
            led = stored(across(candidates(led, percent), labels).select("a", "b"), "pairs")
            labels = merged(labels, stored(_similar(led, grams, percent), "links"))
            left = stored(candidates(crossing_pairs(tokens, labels), percent).select("a", "b"), "pairs")
            labels = merged(labels, stored(_similar(left, grams, percent), "links"))
            linked = labels.select(F.col("node").alias("id"), F.col("component").alias("cluster_id"))
            alone = repeated.join(linked, "id", "left_anti").select("id", F.col("id").alias("cluster_id"))
            members = hold(linked.union(alone), "members")

        found = stored(_places(docs, members), "places")
        documents = F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.max(F.col("doc_id").isNull()).alias("unnamed")
        clusters = found.groupBy("cluster_id").agg(*documents).filter("low < high OR (unnamed AND low IS NOT NULL)").select("cluster_id")
        rows = found.join(stored(clusters, "clusters"), "cluster_id")
        in_text = Window.partitionBy("row").orderBy("word")
        breaks = F.col("word") != F.lag(F.col("word") + F.col("n_words"), 1, -1).over(in_text)
        rows = rows.withColumn("passage", F.sum(breaks.cast("int")).over(in_text))
        rows = rows.withColumn("passage_words", F.sum("n_words").over(Window.partitionBy("row", "passage")))
        rows = stored(rows.filter(F.col("passage_words") >= least_words).drop("row", "word", "passage"), "repeats")
        place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "start")
        kept = stored(rows.groupBy("cluster_id").agg(F.min(place).alias("kept")), "kept")
        result = rows.join(kept, "cluster_id").select(
            "doc_id", "start", "length", "n_words", "passage_words", "cluster_id", F.col("kept.doc_id").alias("first_doc_id"), (place != F.col("kept")).alias("removed")
        )
        return keep(result, "repeats")
