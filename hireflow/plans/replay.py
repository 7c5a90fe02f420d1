"""Replay of the service's request log onto the three tables.

Appends, backups and restores are applied in request order: by request
time, then request id.  A call's position is the pair (requested_at,
request_id), compared as a struct.  Instead of executing calls one by one, the final
content of each table is resolved as a union of *segments*:

* the rows appended to a table between two points of the log, and
* the starting rows of a table.

A table's final rows are the appends since its last successful restore,
plus the content of the backup that restore read.  That backup holds the
appends to its own table since *that* table's last restore before the
backup, plus the content of the backup read by that restore, and so on
back to a table's starting rows.  The chain is followed with small joins
over restore calls only; the rows themselves are joined to the segments
once, at the end, through a broadcast of the (small) segment list.

Calls that would be refused (unsafe backup name, unknown table), restores
with no earlier backup of that name, and appends of uploads that do not
load have no effect.  An append parses its upload under the layout of the
table named in the call.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.functions.names import unsafe_backup_name
from hireflow.plans import uploads as up
from hireflow.plans.requests_log import successful_backups
from hireflow.session import checkpointed

UNIFIED = ["id", "name", "datetime", "department_id", "job_id", "label"]
SEQ_TYPE = "struct<requested_at:timestamp_ntz,request_id:bigint>"


def _null_seq() -> F.Column:
    return F.lit(None).cast(SEQ_TYPE)


def seq() -> F.Column:
    """A call's position in the log."""
    return F.struct(F.col("requested_at").cast("timestamp_ntz").alias("requested_at"), F.col("request_id").alias("request_id"))


def _unified(df: DataFrame, table_col: str | None = None) -> DataFrame:
    """Rows of any hiring table in one shape; columns a table lacks are NULL."""
    cols = set(df.columns)
    label = next((c for c in ("department", "job", "label") if c in cols), None)
    out = [
        (F.col(c) if c in cols else F.lit(None)).cast("long" if c in ("id", "department_id", "job_id") else "string").alias(c)
        for c in UNIFIED[:-1]
    ]
    out.append((F.col(label) if label else F.lit(None)).cast("string").alias("label"))
    extra = [F.col(table_col)] if table_col else []
    return df.select(*extra, *out)


def called_lines(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Parsed lines of each append call's upload, under the layout of the table it names.

    ``upload_id`` is the call's position, because each call judges its upload by itself: the same file
    may load under one table and fail under another.
    """
    calls = requests.where((F.col("route") == "append") & up.known_target("table_arg")).select(
        "upload_id", seq().alias("seq"), F.col("table_arg").alias("table_name")
    )
    lines = uploads.drop("target_table").join(calls, "upload_id").withColumn("target_table", F.col("table_name"))
    return up.parse_lines(lines.withColumn("upload_id", F.col("seq")))


def append_calls(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """(table, seq, upload_id, rows) for each append call that added rows."""
    added = up.upload_status(called_lines(requests, uploads)).where("loads").select(
        F.col("target_table").alias("table"), F.col("upload_id").alias("seq"), F.col("lines").alias("rows")
    )
    return added.join(requests.select(seq().alias("seq"), "upload_id"), "seq")


def appended_rows(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Rows added by each effective append call: (table_name, seq, unified columns)."""
    parsed = called_lines(requests, uploads)
    ok = up.upload_status(parsed).where("loads").select("upload_id")
    parsed = parsed.join(ok, "upload_id", "left_semi")
    hires = up.hire_fields(parsed.where(F.col("table_name") == "hired_employees")).select(
        "table_name", "seq", *UNIFIED[:-1], F.lit(None).cast("string").alias("label")
    )
    dims = up.dimension_fields(parsed.where(F.col("table_name") != "hired_employees")).select(
        "table_name", "seq", "id",
        *[F.lit(None).cast("string").alias(c) for c in ("name", "datetime")],
        *[F.lit(None).cast("long").alias(c) for c in ("department_id", "job_id")],
        "label",
    )
    return hires.unionByName(dims)


def _as_of_last(events: DataFrame, key: str, probe_kind: int, value: str) -> DataFrame:
    """For probe rows (kind == probe_kind), the last ``value`` of earlier other rows with the same key."""
    w = Window.partitionBy(key).orderBy("seq", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("found", F.last(value, ignorenulls=True).over(w)).where(F.col("kind") == probe_kind)


def restore_links(requests: DataFrame) -> DataFrame:
    """Effective restores: (r_seq, table, b_seq, src_table, origin) where origin is the last
    effective restore on the backup's table before the backup (NULL: none)."""
    backups = successful_backups(requests).select(seq().alias("seq"), "name_file", F.col("table_arg").alias("src_table"))
    restores = requests.where(
        (F.col("route") == "restore") & ~unsafe_backup_name("name_file") & up.known_target("table_arg")
    ).select(seq().alias("seq"), "name_file", F.col("table_arg").alias("table"))
    ev = backups.select("seq", "name_file", F.lit(1).alias("kind"), F.struct("seq", "src_table").alias("b")).unionByName(
        restores.select(
            "seq", "name_file", F.lit(2).alias("kind"),
            F.lit(None).cast(f"struct<seq:{SEQ_TYPE},src_table:string>").alias("b"),
        )
    )
    src = _as_of_last(ev, "name_file", 2, "b").where(F.col("found").isNotNull()).select(
        F.col("seq").alias("r_seq"), F.col("found.seq").alias("b_seq"), F.col("found.src_table").alias("src_table")
    )
    eff = restores.select(F.col("seq").alias("r_seq"), "table").join(src, "r_seq")
    ev2 = eff.select(
        F.col("r_seq").alias("seq"), F.col("table").alias("t"), F.lit(1).alias("kind"), F.col("r_seq").alias("r")
    ).unionByName(
        eff.select(F.col("b_seq").alias("seq"), F.col("src_table").alias("t"), F.lit(2).alias("kind"), _null_seq().alias("r"))
        .distinct()
    )
    origin = _as_of_last(ev2, "t", 2, "r").select(
        F.col("seq").alias("b_seq"), F.col("t").alias("src_table"), F.col("found").alias("origin")
    )
    return eff.join(origin, ["b_seq", "src_table"], "left")


def restore_lineage(requests: DataFrame) -> DataFrame:
    """Each effective restore call with the backup it read and where that backup's rows came from.

    ``origin`` is the last effective restore on the backup's table before the
    backup (NULL when the table still held its starting rows plus appends).
    """
    links = restore_links(requests)
    return links.select(
        F.col("r_seq.request_id").alias("request_id"),
        "table",
        F.col("b_seq.request_id").alias("backup_request_id"),
        F.col("src_table").alias("backup_table"),
        F.col("origin.request_id").alias("origin_restore_id"),
    )


def replay_segments(requests: DataFrame, tables: tuple[str, ...] = up.KNOWN_TARGETS) -> DataFrame:
    """Segments of each final table: (final_table, kind, table, lo, hi); kind 'base' or 'appends'."""
    spark = requests.sparkSession
    links = restore_links(requests).persist()
    finals = spark.createDataFrame([(t,) for t in tables], "final_table string")
    last = links.groupBy(F.col("table").alias("final_table")).agg(F.max("r_seq").alias("node"))
    start = finals.join(last, "final_table", "left")
    # lo and hi bound a segment's positions (lo exclusive, hi inclusive); NULL is open.
    segs = [start.select("final_table", F.lit("appends").alias("kind"), F.col("final_table").alias("table"),
                         F.col("node").alias("lo"), _null_seq().alias("hi"))]
    segs.append(start.where(F.col("node").isNull()).select(
        "final_table", F.lit("base").alias("kind"), F.col("final_table").alias("table"), _null_seq().alias("lo"), _null_seq().alias("hi")))
    frontier = start.where(F.col("node").isNotNull()).select("final_table", "node").persist()
    try:
        # Every step goes to an earlier restore, so the chain ends.
        while not frontier.isEmpty():
            step = frontier.join(links.withColumnRenamed("r_seq", "node"), "node")
            segs.append(step.select(
                "final_table", F.lit("appends").alias("kind"), F.col("src_table").alias("table"),
                F.col("origin").alias("lo"), F.col("b_seq").alias("hi")))
            segs.append(step.where(F.col("origin").isNull()).select(
                "final_table", F.lit("base").alias("kind"), F.col("src_table").alias("table"), _null_seq().alias("lo"), _null_seq().alias("hi")))
            nxt = checkpointed(step.where(F.col("origin").isNotNull()).select("final_table", F.col("origin").alias("node")))
            frontier.unpersist()
            frontier = nxt
        return checkpointed(reduce(DataFrame.unionByName, segs))
    finally:
        links.unpersist()


def replay_requests(requests: DataFrame, uploads: DataFrame, hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Final contents of the three tables after replaying the request log, one row per table row."""
    segs = replay_segments(requests)
    base = reduce(
        DataFrame.unionByName,
        [
            _unified(hires.withColumn("table", F.lit("hired_employees")), "table"),
            _unified(departments.withColumn("table", F.lit("departments")), "table"),
            _unified(jobs.withColumn("table", F.lit("jobs")), "table"),
        ],
    )
    base_segs = segs.where(F.col("kind") == "base").select("final_table", "table")
    from_base = base.join(base_segs, "table").select(F.col("final_table").alias("table_name"), *UNIFIED)
    app = appended_rows(requests, uploads).withColumnRenamed("table_name", "table")
    app_segs = segs.where(F.col("kind") == "appends").select("final_table", "table", "lo", "hi")
    in_seg = (F.col("lo").isNull() | (F.col("seq") > F.col("lo"))) & (F.col("hi").isNull() | (F.col("seq") <= F.col("hi")))
    from_appends = app.join(app_segs, "table").where(in_seg).select(F.col("final_table").alias("table_name"), *UNIFIED)
    return from_base.unionByName(from_appends)
