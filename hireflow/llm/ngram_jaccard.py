"""Documents joined by the Jaccard similarity of their word shingles.

Texts with the same set of shingles form one class, and classes are compared.  All shingles
have one order, rare ones first.  Two sets that are similar enough share a shingle among the
first few of each (the prefix), so candidates come from an equi-join on prefix shingles.
Sizes, the position of the first shared shingle and the overlap that parts of the two sets
allow at most rule out candidates before the sets are compared, once for each pair.

A group of thousands of near copies would give all its pairs.  Therefore each prefix shingle
first links its classes to a few leaders of a similar size.  Afterwards only those shingles are
joined whose classes still lie in different components, and only pairs across components.
Such a join loses no component: a pair that is left out is connected already.

All links lie within components, so they are counted there.  Where some pairs of a component were
not compared, its sets are dealt into blocks, and each task counts the links between two blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.llm.components import components
from hireflow.llm.histogram import histogram, marked, marks
from hireflow.llm.storage import scratch, stored, text_id, unused
from hireflow.llm.words import mix, slices, split_words, windows

RANK_BITS = 20  # shingles are ranked by the count of their bin among 2**20
WANTED_BITS = 24  # bins of the filter that picks texts to compare
LEADERS = 4  # of each prefix shingle and size band
PARTS = 64  # parts of a set whose sizes bound an overlap
GROUP = 10_000  # rows of one prefix shingle in a task, about
BLOCK = 1024  # sets of a component whose links are counted together, about
BLOCK_SHINGLES = 1 << 19  # in the sets of a block, about
STEP = 4096  # shingles looked up at a time when links are counted


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a shorter text is one shingle, a text without words has none."""
    words = split_words(texts, lower=True)
    grams = windows(words.hashes, size)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        n = min(size, b - a)
        out.append(np.unique(grams[a : b - size + 1]) if n == size else windows(words.hashes[a:b], n) if n else grams[:0])
    return out


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For each document its set's size, name, part sizes and prefix: the shingles that a similar set must meet.

    ``spread`` says over how many groups the rows of a prefix shingle should be dealt.  It is 1 unless
    the shingle's bin holds far more shingles than others do.
    """

    def hashes(batches):
        for _, texts in slices(batches):
            yield np.concatenate(shingle_sets(texts, size))

    counts = docs.sparkSession.sparkContext.broadcast(
        histogram(docs.select("text"), RANK_BITS, hashes).clip(max=2**31 - 1).astype(np.int32)
    )

    usual = 2 * int(counts.value.mean()) + 1

    def prefixes(batches):
        common = counts.value
        for batch, texts in slices(batches):
            sizes, names, parts, prefix, spread = [], [], [], [], []
            for found in shingle_sets(texts, size):
                n = len(found)
                keep = n - -(-percent * n // 100) + 1
                count = common[found >> np.uint64(64 - RANK_BITS)]
                order = np.argsort(count, kind="stable")[:keep]
                sizes.append(n)
                names.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                parts.append(np.bincount((mix(found) >> np.uint64(58)).astype(np.int64), minlength=PARTS))
                prefix.append(found[order].view(np.int64))
                spread.append(1 + np.maximum(count[order] - usual, 0) // GROUP)
            ends = np.cumsum([0, *map(len, prefix)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.array(parts, pa.list_(pa.int32())),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefix), pa.int64())),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(spread), pa.int32())),
                ],
                names=["doc_id", "text_id", "n_shingles", "name", "parts", "prefix", "spread"],
            )

    schema = "doc_id long, text_id binary, n_shingles long, name binary, parts array<int>, prefix array<long>, spread array<int>"
    return docs.select("doc_id", "text", text_id(F.col("text")).alias("text_id")).mapInArrow(prefixes, schema)


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(id, grams) of the wanted (id, text_id), read from the texts again."""

    def leading(ids: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(x[:8] for x in ids), dtype=">u8").astype(np.uint64)

    def hashes(batches):
        for batch in batches:
            yield leading(batch.column(0).to_pylist())

    bins = docs.sparkSession.sparkContext.broadcast(marks(wanted.select("text_id"), WANTED_BITS, hashes))

    def sets(batches):
        seen: set[bytes] = set()
        for batch, texts in slices(batches):
            ids = batch.column("text_id").to_pylist()
            pick = []
            for k in np.flatnonzero(marked(bins.value, leading(ids))):
                if ids[k] not in seen:
                    seen.add(ids[k])
                    pick.append(k)
            if pick:
                found = shingle_sets([texts[k] for k in pick], size)
                ends = np.cumsum([0, *map(len, found)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[k] for k in pick], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64))),
                    ],
                    names=["text_id", "grams"],
                )

    texts = docs.select("text", text_id(F.col("text")).alias("text_id"))
    return texts.mapInArrow(sets, "text_id binary, grams array<long>").join(wanted, "text_id").dropDuplicates(["text_id"]).select("id", "grams")


def _overlap(n: Column, m: Column, percent: int) -> Column:
    """The fewest shared shingles with which sets of these sizes are similar enough."""
    return F.ceil(percent * (n + m) / (100 + percent))


def candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) that pass the length and the positional filter.

    What follows the first shared shingle limits the overlap.  A pair that may be similar passes
    with the row of that shingle, so every row can be tested by itself, within the join.
    """
    low, high = F.least("n", "m"), F.greatest("n", "m")
    rest = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("bt"))
    fit = pairs.filter((100 * low >= percent * high) & (rest >= _overlap(F.col("n"), F.col("m"), percent)))
    return fit.select("a", "b", "n", "m").distinct()


def _links(docs: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` whose sets are similar enough.

    Most pairs fall by the sizes of their sets' parts alone; only for the others are the texts read.
    """
    least = _overlap(F.col("n"), F.col("m"), percent)
    parts = classes.select("id", "parts")
    both = pairs.join(parts.toDF("a", "a_parts"), "a").join(parts.toDF("b", "b_parts"), "b")
    at_most = F.aggregate(F.zip_with("a_parts", "b_parts", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    with scratch(docs.sparkSession) as keep:
        pairs = stored(both.filter(at_most >= least).select(*pairs.columns), "close")
        ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        sets = stored(_sets(docs, stored(classes.join(ends, "id").select("id", "text_id"), "wanted"), size), "sets")
        shared = F.size(F.array_intersect("a_grams", "b_grams"))
        found = pairs.join(sets.toDF("a", "a_grams"), "a").join(sets.toDF("b", "b_grams"), "b")
        return keep(found.filter(shared >= least).select("a", "b"), "links")


def size_band(percent: int) -> Column:
    """Sets of similar sizes ``n`` have the same band, or neighbouring ones."""
    return F.floor(F.log("n") / F.log(F.lit(100 / percent)))


def _shared_tokens(classes: DataFrame, percent: int) -> DataFrame:
    """(token, band, id, n, at) for the prefix shingles that several classes have."""
    each = classes.select("id", "n", size_band(percent).alias("band"), F.posexplode(F.arrays_zip("prefix", "spread")).alias("at", "t"))
    each = each.select(F.col("t.prefix").alias("token"), F.pmod(F.hash("id"), "t.spread").alias("group"), F.col("t.spread").alias("spread"), "band", "id", "n", "at")
    among = F.count("*").over(Window.partitionBy("token", "group"))
    return each.withColumn("among", among).filter("among > 1 OR spread > 1").select("token", "band", "id", "n", "at")


def leader_pairs(tokens: DataFrame) -> DataFrame:
    """Each class with a few leaders of its prefix shingle and size band; a band's leaders also meet those above.

    An original shares most of its prefix with its copies, while an edited copy has shingles of
    its own.  So classes that share the most lead.
    """
    own = tokens.groupBy("id").agg(F.count("*").alias("shared"))
    ranked = tokens.join(own, "id").withColumn("shared", -F.col("shared") / F.col("n"))
    picks = [F.min(F.struct("shared", F.xxhash64("id", F.lit(k)).alias("pick"), "id", "n", "at")) for k in range(LEADERS)]
    leaders = ranked.groupBy("token", "band").agg(F.array_distinct(F.transform(F.array(*picks), lambda x: x.dropFields("shared", "pick"))).alias("leaders"))
    leaders = stored(leaders.select("token", "band", F.inline("leaders")), "leaders")
    other = leaders.toDF("token", "band", "other", "m", "bt")
    met = tokens.join(other, ["token", "band"]).union(leaders.join(other.withColumn("band", F.col("band") - 1), ["token", "band"]).select(*tokens.columns, "other", "m", "bt"))
    ends = F.array(F.struct("id", "n", "at"), F.struct(F.col("other").alias("id"), F.col("m").alias("n"), F.col("bt").alias("at")))
    return met.filter("id <> other").select(F.array_sort(ends).alias("e")).select(
        F.col("e")[0]["id"].alias("a"), F.col("e")[0]["n"].alias("n"), F.col("e")[0]["at"].alias("at"),
        F.col("e")[1]["id"].alias("b"), F.col("e")[1]["n"].alias("m"), F.col("e")[1]["at"].alias("bt"),
    )


def crossing_tokens(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``tokens`` whose classes lie in different components, with the component of each class."""
    named = tokens.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    named = stored(named, "tokens")
    mixed = named.groupBy("token").agg((F.min("component") < F.max("component")).alias("mixed")).filter("mixed").select("token")
    return stored(named.join(stored(mixed, "mixed"), "token"), "tokens")


def crossing_pairs(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of one prefix shingle that lie in different components."""
    named = crossing_tokens(tokens, labels)
    one = named.select("token", F.col("id").alias("a"), "n", "at", F.col("component").alias("ca"))
    other = named.select("token", F.col("id").alias("b"), F.col("n").alias("m"), F.col("at").alias("bt"), F.col("component").alias("cb"))
    return one.join(other, "token").filter("a < b AND ca <> cb").drop("token", "ca", "cb")


def across(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b, ...) of different components, with these as ca and cb."""
    named = pairs.join(labels.toDF("a", "ca"), "a", "left").join(labels.toDF("b", "cb"), "b", "left")
    return named.withColumns({"ca": F.coalesce("ca", "a"), "cb": F.coalesce("cb", "b")}).filter("ca <> cb")


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, component) once ``links`` (a, b) join components and nodes without a label.

    However many links there are between two components, they count as one.
    """
    joined = components(across(links, labels).select(F.col("ca").alias("a"), F.col("cb").alias("b")).distinct())
    moved = labels.join(joined.toDF("component", "lower"), "component", "left").select("node", F.coalesce("lower", "component").alias("component"))
    return stored(moved.union(joined.join(labels.select("node"), "node", "left_anti").select("node", "component")), "labels")


def _block_links(sets: pa.Table, percent: int) -> pa.Table:
    """(id, n_links) between the sets of two blocks, or within one, each set counted with its copies."""
    ids, copies, block = (sets.column(c).to_numpy() for c in ("id", "copies", "block"))
    grams = sets.column("grams").combine_chunks()
    n = grams.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    _, shingle, count = np.unique(grams.flatten().to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(n)), n)
    several = count[shingle] > 1
    shingle, owner = (np.cumsum(count > 1) - 1)[shingle[several]], owner[several]
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]

    one, other = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    shared = np.zeros((len(one), len(other)))
    for low in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, STEP):
        a, b = np.searchsorted(shingle, [low, low + STEP])
        has = np.zeros((len(n), STEP), np.float32)
        has[owner[a:b], shingle[a:b] - low] = 1
        shared += has[one] @ has[other].T
    linked = 100 * shared >= percent * (n[one][:, None] + n[other] - shared)
    if block.min() == block.max():
        np.fill_diagonal(linked, False)
        found = linked @ copies
    else:
        ids, found = ids[np.concatenate([one, other])], np.concatenate([linked @ copies[other], copies[one] @ linked])
    return pa.table({"id": ids, "n_links": found})


def _link_counts(docs: DataFrame, classes: DataFrame, links: DataFrame, labels: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, n_links): with how many documents of other classes each class of ``labels`` is linked.

    A component with a link between any two of its classes needs no more comparisons.
    """
    members = stored(labels.withColumnRenamed("node", "id").join(classes.select("id", "text_id", "n", "copies"), "id"), "members")
    found = links.join(labels.withColumnRenamed("node", "a"), "a").groupBy("component").agg(F.count("*").alias("found"))
    sizes = members.groupBy("component").agg(F.count("*").alias("members"), F.sum("copies").alias("documents"), F.sum("n").alias("shingles"))
    blocks = 1 + F.greatest(F.expr(f"members div {BLOCK}"), F.expr(f"shingles div {BLOCK_SHINGLES}"))
    sizes = sizes.join(found, "component").withColumn("blocks", blocks).withColumn("complete", F.expr("2 * found = members * (members - 1)"))
    members = stored(members.join(sizes.select("component", "documents", "blocks", "complete"), "component"), "members")
    complete = members.filter("complete").select("id", (F.col("documents") - F.col("copies")).alias("n_links"))
    rest = members.filter("NOT complete")
    if rest.isEmpty():
        return complete
    sets = _sets(docs, rest.select("id", "text_id"), size).join(rest.select("id", "component", "copies", "blocks"), "id")
    sets = sets.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")
    sets = sets.select("component", *pair, "block", "id", "copies", "grams")
    counts = sets.groupBy("component", "low", "high").applyInArrow(lambda table: _block_links(table, percent), "id long, n_links long")
    return complete.union(counts.groupBy("id").agg(F.sum("n_links").alias("n_links")))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """The group of near copies that each document belongs to.

    Words are runs of bytes between ASCII white space, with A-Z in lower case.  Two documents
    are linked when their sets of ``size``-word shingles have a Jaccard similarity of ``percent``
    hundredths or more; a group holds whatever links reach.

    Returns, for each row of ``docs`` (doc_id, text, any others): doc_id; n_shingles (size of the
    set); component_id (the smallest doc_id of the group); n_links (with how many other rows it is
    linked, copies included; left out without ``count_links``, which saves comparisons); text_id;
    group (names the group even where ids are NULL).  A text that is NULL or has no words has no
    shingles and is its own group.  Rows that share a doc_id are compared as separate documents.
    """
    with scratch(docs.sparkSession) as keep:
        docs = docs.select("doc_id", "text")
        with scratch(docs.sparkSession) as hold:
            found = stored(_prefixes(docs, size, percent), "prefixes")
            rows = hold(found.select("doc_id", "text_id", "n_shingles", "name"), "rows")
            columns = [F.first(c).alias(c) for c in ("text_id", "parts", "prefix", "spread")]
            classes = found.filter("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.count("*").alias("copies"), *columns)
            # Ids are fixed once the table is written.
            classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), "classes")
            tokens = hold(_shared_tokens(classes, percent), "tokens")
            classes = hold(classes.drop("prefix", "spread"), "classes")

        pairs = stored(candidates(leader_pairs(tokens), percent), "pairs")
        links = _links(docs, classes, pairs, size, percent)
        labels = components(links)
        left = candidates(crossing_pairs(tokens, labels), percent).join(pairs.select("a", "b"), ["a", "b"], "left_anti")
        left = stored(left, "pairs")
        if not left.isEmpty():
            more = _links(docs, classes, left, size, percent)
            labels = merged(labels, more)
            links = links.union(more)

        named = labels.withColumnRenamed("node", "id").join(classes.select("id", "name", "first_id", "copies"), "id")
        if count_links:
            named = named.join(_link_counts(docs, classes, links, labels, size, percent), "id")
        else:
            named = named.withColumn("n_links", F.lit(0).cast("long"))
        named = stored(named.withColumn("n_links", F.col("n_links") + F.col("copies") - 1), "named")
        first = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.min("name").alias("group"))
        linked = named.join(stored(first, "first"), "component").select("name", "component_id", "n_links", "group")
        alone = classes.join(named.select("id"), "id", "left_anti").select("name", F.col("first_id").alias("component_id"), (F.col("copies") - 1).alias("n_links"), F.col("name").alias("group"))
        groups = stored(linked.union(alone), "groups")
        result = rows.join(groups, "name", "left").select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "text_id",
            "group",
        )
        return keep(result if count_links else result.drop("n_links"), "groups")


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id, NULL last.

    Rows whose text has no words all stay.
    """
    doc, text, copies = (unused(docs, c) for c in ("kept_doc", "kept_text", "copies"))
    groups = similar_documents(docs, size, percent, count_links=False).filter("n_shingles > 0")
    # Rows that repeat a document whole count together.
    groups = groups.groupBy("group", "doc_id", "text_id").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id", "copies")).alias("kept")
    kept = groups.groupBy("group").agg(first).select("kept.doc_id", "kept.text_id", "kept.copies").toDF(doc, text, copies)
    kept = stored(kept, "kept")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    named = docs.filter(has_words)
    named = named.join(kept, named["doc_id"].eqNullSafe(kept[doc]) & (text_id(named["text"]) == kept[text]))
    repeated = named.filter(F.col(copies) > 1).dropDuplicates([doc, text])
    return named.filter(F.col(copies) == 1).union(repeated).drop(doc, text, copies).union(docs.filter(~has_words))
