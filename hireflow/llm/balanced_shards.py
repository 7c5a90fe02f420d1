"""Shards of equal size that keep linked documents together, by balanced label propagation.

Every document starts in a random shard.  In each round, linked documents want to go where most of
their neighbours are, among the shards that are not full.  A shard takes in as many as its quota
allows; those refused turn to others in the next round.  Documents with many links go first, since the
others fit into the room that they leave.  Rounds end when no link is cut any more.

Copies are all neighbours of each other and alike, so a round handles how many copies of a text each
shard holds instead of the single links between them.  A text with more copies than a shard has rows
is dealt as several parts.  Documents without links fill what is left.  Finally all documents are put
in the order of their shards and cut into parts whose row counts differ by one at most, so only texts
that lie on a cut, or are larger than a shard, are split.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.llm.storage import scratch, stored, text_id

SLACK = 1.05  # times an even share of all rows that a shard may take in
STEP = 8  # each round calls texts with this many times fewer copies than the one before
ROUNDS = 40  # whoever is still refused after these is let in, and the final cuts even that out
UNIT = ["group", "part"]


def _chance(*what: Column | str) -> Column:
    """A number from 0 to 1 that follows from its arguments."""
    return F.pmod(F.xxhash64(*what), F.lit(1 << 30)) / float(1 << 30)


def _by_room(room: list[float], draw: Column) -> Column:
    """A shard drawn in proportion to the room in each."""
    shard, upto = F.lit(len(room) - 1), 0.0
    for s in reversed(range(len(room))):
        upto = sum(room[: s + 1]) / max(1e-9, sum(room))
        shard = F.when(draw < upto, s).otherwise(shard)
    return shard


def wishes(places: DataFrame, free: list[int], turn: int) -> DataFrame:
    """(group, part, n, to) for each unit of ``places`` (group, part, shard, n): the free shard with most of it."""
    # Ties fall the same way for all copies of a text.
    seen = F.when(F.col("shard").isin(free), F.struct("n", _chance(*UNIT, "shard").alias("tie"), "shard"))
    best = places.groupBy(*UNIT).agg(F.max(seen)["shard"].alias("best"), F.sum("n").alias("n"))
    anywhere = F.get(F.array(*map(F.lit, free)), F.floor(_chance(*UNIT, F.lit(turn)) * len(free)).cast("int"))
    return best.select(*UNIT, "n", F.coalesce("best", anywhere).alias("to"))


def propagate(members: DataFrame, shards: int, quota: float) -> DataFrame:
    """(node, shard) for all nodes of ``members`` (node, group, count); the ``count`` nodes of a group are neighbours."""
    part = F.floor(_chance("node", F.lit("part")) * F.ceil(F.col("count") / quota)).alias("part")
    members = members.select("node", "group", "count", part)
    start = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")
    places = stored(members.groupBy(*UNIT, "count", start.alias("shard")).agg(F.count("*").alias("n")), "places")
    settled, used, refused, most, turn = [], [0] * shards, places.limit(0), None, 0
    while True:
        least = max(1, int(quota / STEP ** (turn + 1)))
        called = places.filter(F.col("count") >= least)
        called = refused.unionByName(called if most is None else called.filter(F.col("count") < most))
        free = [s for s in range(shards) if used[s] < quota] or list(range(shards))
        wanted = stored(wishes(called, free, turn), "wishes")
        coming = {r[0]: r[1] for r in wanted.groupBy("to").agg(F.sum("n")).collect()}  # one row for each shard
        shares = [min(1.0, max(0.0, quota * SLACK - used[s]) / coming.get(s, 1)) if turn < ROUNDS else 1.0 for s in range(shards)]
        # All copies are let in together, or none.
        admitted = _chance(*UNIT, F.lit(-1 - turn)) < F.get(F.array(*map(F.lit, shares)), F.col("to"))
        settled.append(wanted.filter(admitted).select(*UNIT, "n", F.col("to").alias("shard")))
        for shard, n in settled[-1].groupBy("shard").agg(F.sum("n")).collect():
            used[shard] += n
        all_in = all(shares[s] == 1.0 for s in coming)
        if all_in and least == 1:
            break
        refused = places.limit(0) if all_in else stored(called.join(wanted.filter(~admitted).select(*UNIT), UNIT, "left_semi"), "refused")
        most, turn = least, turn + 1
    placed = reduce(DataFrame.unionByName, settled)

    # Shards that hold parts of one text become neighbours: the final cuts may pass rows on to the next shard.
    largest = {r[0]: bytes(r[1]["group"]) for r in placed.groupBy("shard").agg(F.max(F.struct("n", "group"))).collect()}
    times = Counter(largest.values())
    order = sorted(range(shards), key=lambda s: (-times[largest.get(s)], largest.get(s, b""), s))
    number = F.element_at(F.array(*(F.lit(order.index(s)) for s in range(shards))), F.col("shard") + 1)
    return stored(members.join(placed.select(*UNIT, number.alias("shard")), UNIT).select("node", "shard"), "shards")


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The shard of each row of ``docs`` (doc_id, text); documents with equal texts are linked.

    Returns doc_id; size (bytes of the text in UTF-8 plus 1); text_crc32; law ("rows": the row counts
    of any two shards differ by one at most); shard (from 0); slot (the place in the shard, from 0
    without gaps); grown_shard (NULL: this law moves rows freely when shards are added).  NULL
    texts count as empty ones.  Repeated rows are documents of their own.
    """
    with scratch(docs.sparkSession) as keep:
        text = F.coalesce("text", F.lit("")).cast("binary")
        rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), text_id(F.col("text")).alias("group"))
        rows = stored(rows.withColumn("node", F.monotonically_increasing_id()), "documents")
        total = rows.count()
        quota = total / shards
        linked = stored(rows.groupBy("group").count().filter("count > 1"), "groups")
        members = stored(rows.join(linked, "group").select("node", "group", "count"), "members")
        labels = propagate(members, shards, quota)

        used = {r[0]: r[1] for r in labels.groupBy("shard").count().collect()}  # one row for each shard
        room = [max(0.0, quota - used.get(s, 0)) for s in range(shards)]
        filler = _by_room(room, _chance("node", F.lit("filler")))
        # Documents without links lie at both ends of a shard, where the cuts fall.
        side = F.when(F.col("shard").isNotNull(), 0).when(_chance("node", F.lit("side")) < 0.5, -1).otherwise(1)
        order = ["shard", "side", "group", "node"]
        placed = rows.join(labels, "node", "left").withColumn("side", side).withColumn("shard", F.coalesce("shard", filler))
        placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
        # The number counts rows within a partition, and the partition stands in its upper bits.
        placed = keep(placed.select("doc_id", "size", "text_crc32", F.monotonically_increasing_id().alias("place")), "placed")
    part = F.shiftright("place", 33)
    before, counts = 0, []
    for r in placed.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row for each partition
        counts.append((r["part"], before))
        before += r["count"]
    offsets = placed.sparkSession.createDataFrame(counts, "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    small, larger = total // shards, total % shards
    edge = larger * (small + 1)
    in_larger = F.col("rank") < edge
    shard = F.when(in_larger, F.floor(F.col("rank") / (small + 1))).otherwise(larger + F.floor((F.col("rank") - edge) / max(1, small)))
    slot = F.when(in_larger, F.col("rank") % (small + 1)).otherwise((F.col("rank") - edge) % max(1, small))
    ranked = placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("rank", rank)
    return ranked.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), shard.cast("int").alias("shard"), slot.cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
