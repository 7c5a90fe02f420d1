"""What each logged report call returned, from the tables as they stood at its turn.

The tables are not rebuilt for every call.  Rows are first counted at the grain that the reports need:
hires per department and job id, dimension rows per id and name.  Each count gets the range of report
calls that saw it, from the load or restore that put it into a table to the restore that removed it.
Joining these counts where their ranges meet gives every department and job name's hires over the
log as a few changes, and an answer is the sum of the changes up to its call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.operators.running import running
from hireflow.plans.backup_history import first_epoch, with_epoch
from hireflow.plans.replay import appended_rows, restore_links, seq
from hireflow.plans.reports import timed_hires
from hireflow.session import checkpointed

# The tables that each report reads.
REPORTS = {
    "report_by_quarter": ("hired_employees", "departments", "jobs"),
    "report_above_mean": ("hired_employees", "departments"),
}
TABLES = REPORTS["report_by_quarter"]


def _ancestors(links: DataFrame) -> DataFrame:
    """(r_seq, older): each restore with itself and all restores that its rows went through before."""
    reach = links.select("r_seq", F.col("r_seq").alias("older"))
    jump = checkpointed(links.where("origin IS NOT NULL").select("r_seq", F.col("origin").alias("up")))
    while not jump.isEmpty():
        # ``reach`` covers all distances below that of ``jump``; one step doubles both.
        further = jump.join(reach.withColumnRenamed("r_seq", "up"), "up").select("r_seq", "older")
        reach = checkpointed(reach.unionByName(further))
        onwards = jump.select(F.col("r_seq").alias("up"), F.col("up").alias("next"))
        jump = checkpointed(jump.join(onwards, "up").select("r_seq", F.col("next").alias("up")))
    return reach


def _without_breaks(stays: DataFrame, *keys: str) -> DataFrame:
    """(keys, since, until): stays of the same rows that follow each other at once, as one."""
    order = Window.partitionBy(*keys).orderBy("since")
    returned = F.coalesce(F.lag("until").over(order) < F.col("since"), F.lit(True))
    stays = stays.withColumn("__stay", F.sum(returned.cast("int")).over(order))
    ends = F.min("since").alias("since"), F.max_by("until", "since").alias("until")
    return stays.groupBy(*keys, "__stay").agg(*ends).drop("__stay")


def _stays(links: DataFrame, appends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where loaded rows were, and what each table was.

    The first result has (holder, seq, since, until) for every time that the rows of the append call
    ``seq`` were in the table ``holder``; without ``seq``, it is the time of the holder's own starting
    rows.  The second has (table, epoch, layout): the table whose columns it had after the restore ``epoch``.
    """
    spark = links.sparkSession
    tables = spark.createDataFrame([(t,) for t in TABLES], "table string")
    epochs = tables.withColumn("epoch", first_epoch()).unionByName(links.select("table", F.col("r_seq").alias("epoch")))
    epochs = checkpointed(epochs.withColumn("until", F.lead("epoch").over(Window.partitionBy("table").orderBy("epoch"))))
    older = links.select(F.col("r_seq").alias("older"), F.col("src_table").alias("source"), "origin", "b_seq")
    inherited = epochs.join(_ancestors(links).withColumnRenamed("r_seq", "epoch"), "epoch").join(older, "older")
    inherited = checkpointed(inherited.select("table", "epoch", "until", "source", "origin", "b_seq"))
    began = inherited.where("origin IS NULL").select("table", "epoch", "until", F.col("source").alias("layout"))
    began = began.unionByName(epochs.where(F.col("epoch") == first_epoch()).withColumn("layout", F.col("table")))

    appends = checkpointed(with_epoch(appends, links))
    own = appends.join(epochs, ["table", "epoch"]).select(F.col("table").alias("holder"), "seq", F.col("seq").alias("since"), "until")
    copied = inherited.select(
        F.col("table").alias("holder"), F.col("epoch").alias("since"), "until", "b_seq",
        F.col("source").alias("table"), F.coalesce("origin", first_epoch()).alias("epoch"),
    )
    # The appends between two backups that were restored share their later stays, whatever their number.
    taken = copied.select("table", "epoch", F.col("b_seq").alias("seq"), F.col("b_seq").alias("backup")).distinct()
    both = appends.select("table", "epoch", "seq", F.lit(True).alias("append")).unionByName(taken, allowMissingColumns=True)
    kept = checkpointed(running(both, ["table", "epoch"], "min", "backup", "kept_by", backwards=True).where("append AND kept_by IS NOT NULL"))
    groups = kept.select("table", "epoch", "kept_by").distinct().join(copied, ["table", "epoch"]).where("kept_by <= b_seq")
    groups = _without_breaks(groups, "holder", "table", "epoch", "kept_by")
    copied = kept.join(groups, ["table", "epoch", "kept_by"]).select(*own.columns)
    start = began.where(F.col("table") == F.col("layout")).select(
        F.col("table").alias("holder"), F.lit(None).cast(own.schema["seq"].dataType).alias("seq"), F.col("epoch").alias("since"), "until"
    )
    return own.unionByName(copied).unionByName(start), began.select("table", "epoch", "layout")


def _seen(stays: DataFrame, log: DataFrame) -> DataFrame:
    """``stays`` as numbers of answered report calls, the first that saw the rows and the first that no longer did.

    Rows that left a table and came back between two such calls did not leave for the reports.
    """
    since = log.select(F.col("seq").alias("since"), F.col("calls").alias("__before"))
    until = log.select(F.col("seq").alias("until"), F.col("calls").alias("__last"))
    both = stays.join(since, "since", "left").join(until, "until", "left").select(
        "holder", "seq", (F.coalesce("__before", F.lit(0)) + 1).alias("since"), (F.coalesce("__last", F.lit(2**62)) + 1).alias("until")
    )
    return _without_breaks(both.where("since < until"), "holder", "seq").withColumnsRenamed({"since": "a", "until": "b"})


def _changes(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, call, n, before): the count of each key from ``call`` on, and what it was until then."""
    enters, leaves = ((F.col("a"), F.col("n")), (F.col("b"), -F.col("n")))
    ends = F.inline(F.array(*[F.struct(call.alias("call"), d.alias("d")) for call, d in (enters, leaves)]))
    steps = counts.select(*keys, ends).groupBy(*keys, "call").agg(F.sum("d").alias("d")).where("d <> 0")
    order = Window.partitionBy(*keys).orderBy("call").rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumn("n", F.sum("d").over(order)).withColumn("before", F.col("n") - F.col("d")).drop("d")


def _quarter_answers(counts: DataFrame, calls: DataFrame) -> DataFrame:
    """Rows and hires of the quarterly report at each call."""
    steps = _changes(counts, ["department", "job"]).groupBy("call").agg(
        F.sum((F.col("n") > 0).cast("long") - (F.col("before") > 0).cast("long")).alias("rows"),
        F.sum(F.col("n") - F.col("before")).alias("hires"),
    )
    summed = calls.join(steps, "call", "left").withColumn("log", F.lit(1))
    for name in ("rows", "hires"):
        summed = running(summed, ["log"], "sum", name, f"report_{name}")
    return summed.select("call", "report_rows", "report_hires")


def _mean_answers(counts: DataFrame, calls: DataFrame) -> DataFrame:
    """Rows and hires of the above-the-mean report at each call."""
    keys = ["department_id", "department"]
    steps = _changes(counts, keys)
    until = F.lead("call").over(Window.partitionBy(*keys).orderBy("call"))
    # The last change of a key takes its count to 0 or lies after the last call.
    held = steps.withColumn("until", until).where("n > 0 AND until IS NOT NULL")
    last = calls.agg(F.max("call").alias("last"))
    held = held.where(F.col("call") <= last.scalar()).withColumn("until", F.least("until", last.scalar() + 1))
    held = held.select("department", "n", F.explode(F.sequence("call", F.col("until") - 1)).alias("call"))
    held = checkpointed(held)
    means = held.groupBy("call").agg(F.try_divide(F.sum("n").cast("double"), F.count_distinct("department")).alias("mean"))
    above = held.join(means, "call").where("n > mean")
    return above.groupBy("call").agg(F.count("*").alias("report_rows"), F.sum("n").alias("report_hires"))


def reports_as_served(
    requests: DataFrame, uploads: DataFrame, hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """One row per report call: request_id, route, answered, report_rows and report_hires.

    A call fails if a table then had the columns of another one, from a restored backup; both numbers are
    NULL then.  An empty answer has 0 in both.  ``report_hires`` is the sum of all counts in the answer.
    """
    links = checkpointed(restore_links(requests))
    rows = checkpointed(appended_rows(requests, uploads))
    stays, layouts = _stays(links, rows.select(F.col("table_name").alias("table"), "seq").distinct())
    stays, layouts = checkpointed(stays), checkpointed(layouts)

    none = F.lit(None).cast(rows.schema["seq"].dataType).alias("seq")
    new_hires = rows.where("table_name = 'hired_employees'").select("seq", "datetime", "department_id", "job_id")
    cells = timed_hires(hires.select(none, *new_hires.columns[1:]).unionByName(new_hires), year)
    cells = checkpointed(cells.groupBy("seq", "department_id", "job_id").agg(F.count("*").alias("n")))
    names = {
        key: given.select(none, "id", F.col(label).alias("label")).unionByName(rows.select("seq", "id", "label"))
        .where("id IS NOT NULL").groupBy("seq", "id", "label").agg(F.count("*").alias("m"))
        for key, label, given in (("departments", "department", departments), ("jobs", "job", jobs))
    }

    answers = []
    for route, tables in REPORTS.items():
        at = requests.where(F.col("route") == route).select(seq().alias("seq"), F.explode(F.array(*map(F.lit, tables))).alias("table"))
        at = with_epoch(at, links).join(layouts, ["table", "epoch"])
        whole = at.groupBy("seq").agg(F.bool_and(F.col("table") == F.col("layout")).alias("answered"))
        # Only answered calls are numbered.  While a table holds another one's rows, nothing has to be counted.
        log = requests.select(seq().alias("seq"), "route", F.lit(1).alias("log")).join(whole, "seq", "left")
        log = log.withColumn("one", F.coalesce("answered", F.lit(False)).cast("long"))
        log = checkpointed(running(log, ["log"], "sum", "one", "calls").select("seq", "route", "answered", "calls"))
        asked = log.where(F.col("route") == route).withColumn("call", F.when(F.col("answered"), F.col("calls")))
        calls = asked.where("answered").select("seq", "route", "call")
        seen = checkpointed(_seen(stays, log))

        def held(counts: DataFrame, table: str) -> DataFrame:
            when = seen.where(F.col("holder") == table).withColumnRenamed("seq", "__seq")
            return counts.join(when, F.col("seq").eqNullSafe(F.col("__seq"))).drop("seq", "__seq", "holder")

        counts = held(cells, "hired_employees")
        if "jobs" not in tables:
            counts = counts.groupBy("department_id", "a", "b").agg(F.sum("n").alias("n"))
        for table in tables[1:]:
            key, label = (("department_id", "department"), ("job_id", "job"))[table == "jobs"]
            dim = held(names[table], table).select(F.col("id").alias(key), F.col("label").alias(label), "m", F.col("a").alias("a2"), F.col("b").alias("b2"))
            counts = counts.join(dim, key).withColumns(
                {"a": F.greatest("a", "a2"), "b": F.least("b", "b2"), "n": F.col("n") * F.col("m")}
            ).where("a < b").drop("a2", "b2", "m")
        found = (_quarter_answers if "jobs" in tables else _mean_answers)(counts, calls)

        number = {c: F.when(F.col("answered"), F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("report_rows", "report_hires")}
        answers.append(
            asked.join(found, "call", "left").select(F.col("seq.request_id").alias("request_id"), "route", "answered", *number.values())
        )
    return answers[0].unionByName(answers[1])
