"""Equal texts found through an extendible-hash index on shared files.

A text's key is a hash of 63 bits.  The index has one entry for each different text, so a text that
a third of all rows share takes no more room than any other.  Buckets hold the entries whose keys
begin with the same bits.  The directory starts with one bucket for each task; where a bucket is
overfull, one more bit splits it, until none is.  Each bucket is one folder of the index, written by
the task that owns its range of keys.

Hashes only bring texts together: rows count as equal when Spark has grouped them by their bytes.
Different texts with the same key are chained in their bucket, and rows with such a key are looked up
by their whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.llm.storage import scratch, stored
from hireflow.session import new_work_dir

KEY_BITS = 63
SLOT_BITS = 20  # the directory knows keys by this many bits, so it has about a million rows at most
BUCKET_ENTRIES = 1_000_000


def _key(text: Column, key_bits: int) -> Column:
    """The first ``key_bits`` bits of the hash, followed by zeros."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - key_bits), KEY_BITS - key_bits)


def directory(entries: DataFrame, most: int, bits: int) -> DataFrame:
    """(slot, bucket) for all slots that ``entries`` (slot) use; no bucket has more than ``most`` entries.

    A bucket is named by the bits that its keys begin with, and a 1 in front of them.  At first these
    are ``bits`` bits.  In each round, overfull buckets are split in two.
    """
    bucket = F.expr(f"shiftright(slot, {SLOT_BITS} - bits) + shiftleft(1L, bits)")
    slots = entries.groupBy("slot").agg(F.count("*").alias("n")).withColumn("bits", F.lit(bits))
    while True:
        slots = slots.withColumn("bucket", bucket)
        full = F.sum("n").over(Window.partitionBy("bucket")) > most
        slots = stored(slots.withColumn("full", full & (F.col("bits") < SLOT_BITS)), "directory")
        if slots.filter("full").isEmpty():
            return slots.select("slot", "bucket")
        slots = slots.select("slot", "n", (F.col("bits") + F.col("full").cast("int")).alias("bits"))


def text_index(docs: DataFrame, key_bits: int = KEY_BITS, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The index of the texts of ``docs`` (doc_id, text), written to the shared folder.

    One row for each different text: bucket, key, chain (how many different texts have this key),
    keep_id (the largest doc_id with the text) and group_size (the number of rows with it).
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "text-index")
    with scratch(spark):
        text = F.coalesce("text", F.lit(""))
        rows = docs.select("doc_id", text.alias("text"), _key(text, key_bits).alias("key"))
        entries = rows.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).drop("text")
        entries = stored(entries.withColumn("slot", F.shiftright("key", KEY_BITS - SLOT_BITS)), "entries")
        owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
        entries = entries.join(directory(entries, bucket_entries, min(SLOT_BITS, (owners - 1).bit_length())), "slot").drop("slot")
        chain = F.count("*").over(Window.partitionBy("bucket", "key"))
        entries = entries.repartition("bucket").withColumn("chain", chain)
        entries.sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(path)
        return spark.read.schema(entries.schema).parquet(path)


def exact_copies(docs: DataFrame, key_bits: int = KEY_BITS, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) have equal texts; of equal ones, the largest doc_id stays.

    Returns one row for each row: doc_id; keep_id (the doc_id that stays); group_size (rows with this
    text); kept; text_sha256.  A NULL text equals an empty one.  Rows with the same doc_id are one
    document, kept or dropped together.  A row without doc_id stays only if all its copies lack one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), _key(text, key_bits).alias("key"))
    index = text_index(docs, key_bits, bucket_entries)
    copies = index.filter("chain = 1 and group_size > 1").select("key", "keep_id", "group_size")
    shown = ["doc_id", F.sha2("text", 256).alias("text_sha256")]
    chained = index.filter("chain > 1").select("key").distinct()
    if chained.isEmpty():
        found = rows.select("key", *shown).join(copies, "key", "left")
    else:
        alone = rows.join(chained, "key", "left_anti").select("key", *shown).join(copies, "key", "left")
        crowded = rows.join(chained, "key", "left_semi")
        same = crowded.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        found = alone.unionByName(crowded.join(same, ["key", "text"]).select("key", *shown, "keep_id", "group_size"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256",
    )
