"""What the request log leaves in the backup store, and which uploads its restores wiped out.

A table's life is cut into *epochs* by the restores that took effect on it; the first epoch holds the
starting rows.  Every restore continues the epoch in which its backup was taken, so epochs form
trees, even across tables.  Both questions are answered on these trees, whose size is that of the log;
the rows of the tables are only counted.  Chains of restores are followed by pointer doubling, so
their length costs its logarithm in jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.operators.running import running
from hireflow.plans.replay import SEQ_TYPE, append_calls, restore_links, seq
from hireflow.plans.requests_log import successful_backups
from hireflow.session import checkpointed


def first_epoch() -> Column:
    """A position before all calls; it names the epoch of a table that was not restored yet."""
    start = F.struct(F.lit("0001-01-01").cast("timestamp_ntz").alias("requested_at"), F.lit(-(2**63)).alias("request_id"))
    return start.cast(SEQ_TYPE)


def with_epoch(calls: DataFrame, links: DataFrame) -> DataFrame:
    """``calls`` (table, seq, ...) with the epoch of their table: the last restore on it before them."""
    restores = links.select("table", F.col("r_seq").alias("seq"), F.col("r_seq").alias("__restored"))
    both = calls.withColumn("__call", F.lit(True)).unionByName(restores, allowMissingColumns=True)
    both = running(both, ["table"], "max", "__restored", "epoch").where("__call").drop("__call", "__restored")
    return both.withColumn("epoch", F.coalesce("epoch", first_epoch()))


def _backup_rows(backups: DataFrame, appends: DataFrame, links: DataFrame, starting_rows: DataFrame) -> DataFrame:
    """(request_id, rows) for each of ``backups`` (table, seq): the rows that its table held."""
    loaded = appends.select("table", "seq", "rows").unionByName(
        backups.select("table", "seq", F.lit("backup").alias("kind")), allowMissingColumns=True
    ).unionByName(links.select("table", F.col("r_seq").alias("seq"), F.lit("restore").alias("kind")), allowMissingColumns=True)
    loaded = checkpointed(running(loaded, ["table"], "sum", "rows", "loaded").where("kind IS NOT NULL"))
    at_restore = loaded.where("kind = 'restore'").select(F.col("seq").alias("epoch"), F.col("loaded").alias("until_restore"))
    source = links.select(F.col("r_seq").alias("epoch"), F.col("b_seq.request_id").alias("source"))
    nodes = with_epoch(loaded.where("kind = 'backup'").select("table", "seq", "loaded"), links)
    nodes = nodes.join(at_restore, "epoch", "left").join(source, "epoch", "left").join(starting_rows, "table")
    # Rows of its own epoch; those it began with are in the backup that the restore read.
    own = F.col("loaded") - F.coalesce("until_restore", F.lit(0)) + F.when(F.col("source").isNull(), F.col("start")).otherwise(0)
    nodes = checkpointed(nodes.select(F.col("seq.request_id").alias("request_id"), own.alias("rows"), "source"))
    while not nodes.where("source IS NOT NULL").isEmpty():
        older = nodes.select(F.col("request_id").alias("source"), F.col("rows").alias("more"), F.col("source").alias("next"))
        joined = nodes.join(older, "source", "left")
        nodes = checkpointed(joined.select("request_id", (F.col("rows") + F.coalesce("more", F.lit(0))).alias("rows"), F.col("next").alias("source")))
    return nodes.select("request_id", "rows")


def stored_backups(requests: DataFrame, uploads: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per backup name in the store after all logged calls.

    Returns name_file; table_name; request_id and written_at of the last call that wrote it; writes, how
    many calls wrote the name; backup_rows, the rows the table held at the last one.
    """
    links = checkpointed(restore_links(requests))
    written = successful_backups(requests).select("name_file", F.col("table_arg").alias("table"), seq().alias("seq"))
    starting = [df.agg(F.count("*").alias("start")).select(F.lit(name).alias("table"), "start") for name, df in tables.items()]
    rows = _backup_rows(written.drop("name_file"), append_calls(requests, uploads), links, reduce(DataFrame.unionByName, starting))
    last = written.groupBy("name_file").agg(F.max(F.struct("seq", "table")).alias("last"), F.count("*").alias("writes"))
    last = last.select("name_file", F.col("last.table").alias("table_name"), "last.seq.request_id", F.col("last.seq.requested_at").alias("written_at"), "writes")
    return last.join(rows, "request_id").select(
        "name_file", "table_name", "request_id", "written_at", "writes", F.col("rows").alias("backup_rows")
    )


def _last_descendants(links: DataFrame) -> DataFrame:
    """(r_seq, table, latest): the last epoch of each table among those that go back to the restore ``r_seq``."""
    latest = links.select("r_seq", "table", F.col("r_seq").alias("latest"))
    above = links.select("r_seq", F.col("origin").alias("above"))
    while not above.where("above IS NOT NULL").isEmpty():
        # ``latest`` knows descendants nearer than ``above`` is; handing it up doubles the distance.
        handed = latest.join(above.where("above IS NOT NULL"), "r_seq").select(F.col("above").alias("r_seq"), "table", "latest")
        latest = checkpointed(latest.unionByName(handed).groupBy("r_seq", "table").agg(F.max("latest").alias("latest")))
        next_above = above.select(F.col("r_seq").alias("above"), F.col("above").alias("next"))
        above = checkpointed(above.join(next_above, "above", "left").select("r_seq", F.col("next").alias("above")))
    return latest


def uploads_lost_to_restores(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Append calls whose rows are no longer in their table, with the restore that last removed them.

    Returns request_id, upload_id, table_name, lost_rows and lost_by.  Equal rows from other calls do
    not count, nor do copies of the rows in other tables or in backups.

    An append's rows live on in its own epoch and in every epoch that goes back to a later backup of it.
    The restore after the last such epoch of the table removed them.
    """
    links = checkpointed(restore_links(requests))
    appends = with_epoch(append_calls(requests, uploads), links)
    heirs = links.join(_last_descendants(links).withColumnRenamed("table", "src_table"), ["r_seq", "src_table"]).select(
        F.col("src_table").alias("table"), F.coalesce("origin", first_epoch()).alias("epoch"), F.col("b_seq").alias("seq"), "latest"
    )
    kept = running(appends.unionByName(heirs, allowMissingColumns=True), ["table", "epoch"], "max", "latest", "heir", backwards=True)
    kept = kept.where("rows IS NOT NULL").withColumn("epoch", F.greatest("epoch", "heir"))
    first = links.select("table", first_epoch().alias("epoch")).distinct()
    epochs = first.unionByName(links.select("table", F.col("r_seq").alias("epoch")))
    ends = epochs.withColumn("ended_by", F.lead("epoch").over(Window.partitionBy("table").orderBy("epoch")))
    lost = kept.join(ends.where("ended_by IS NOT NULL"), ["table", "epoch"])
    return lost.select(
        F.col("seq.request_id").alias("request_id"), "upload_id", F.col("table").alias("table_name"),
        F.col("rows").alias("lost_rows"), F.col("ended_by.request_id").alias("lost_by"),
    )
