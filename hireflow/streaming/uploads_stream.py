"""Structured Streaming jobs over uploaded files.

The source is a folder (or file) of Parquet upload lines with the
``uploads`` schema; new files are picked up as they land.  The lines of an
upload may be spread over any files and micro-batches.  ``foreachBatch``
parses and validates a batch's lines with the same plans as the batch jobs,
and writes them with counts per upload to ``batch=<id>`` folders that a replay
overwrites.  Reading a result adds up the counts of all batches, so an upload
is judged by every line received so far: a bad line that arrives late takes
back the lines before it.  The checkpoint location records which files were
handled, so a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hireflow.functions.files import admitted_file
from hireflow.functions.hire_time import hire_instant
from hireflow.plans import reports, uploads as up
from hireflow.schemas import DIMENSION_LABEL, TABLE_SCHEMAS
from hireflow.session import checkpointed
from hireflow.sources.table_store import HadoopFiles
from hireflow.streaming.batch_output import BatchOutput

UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns that describe an upload, and its lines in one micro-batch.
COUNTS_SCHEMA = T.StructType(
    [f for f in UPLOADS_SCHEMA.fields if f.name not in ("line_no", "line")]
    + [T.StructField("lines", T.LongType()), T.StructField("invalid_lines", T.LongType())]
)


# Files taken per micro-batch: large enough to catch up quickly after a stop,
# small enough to keep one batch's work bounded.
FILES_PER_TRIGGER = 64


def read_upload_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A streaming DataFrame of upload lines landing at ``source``.

    ``source`` is a folder that new files land in, or a glob of folders; a
    single file is watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(UPLOADS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if not any(ch in source for ch in "*?[{") and not HadoopFiles(spark).is_dir(source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _status(out: BatchOutput) -> DataFrame:
    """The status of every upload by the counts of all batches."""
    return up.status_of(out.read("_counts", COUNTS_SCHEMA))


def _loading(out: BatchOutput) -> DataFrame:
    """Ids of the uploads that load; computed once, so that Spark can split a large upload in the join."""
    return checkpointed(_status(out).where("loads").select("upload_id"))


def loaded_table(spark: SparkSession, work: str, table: str) -> DataFrame:
    """The rows that ``stream_uploads_to_tables`` has loaded into ``table``."""
    out = BatchOutput(spark, f"{work}/tables")
    schema = T.StructType([T.StructField("upload_id", T.LongType()), *TABLE_SCHEMAS[table].fields])
    rows = out.read(table, schema).join(_loading(out), "upload_id", "left_semi")
    return rows.select(*TABLE_SCHEMAS[table].fieldNames())


def stream_uploads_to_tables(spark: SparkSession, source: str, work: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Append every loading upload to its table exactly once; report uploads and rows per table.

    Read the tables with ``loaded_table``: it leaves out the lines of uploads that do not load.
    """
    out = BatchOutput(spark, f"{work}/tables")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = up.parse_lines(batch).persist()
        try:
            out.write("_counts", batch_id, up.line_counts(lines))
            good = lines.where("admitted AND valid")
            hires = up.hire_fields(good.where(F.col("target_table") == "hired_employees"))
            out.write("hired_employees", batch_id, hires.select("upload_id", *TABLE_SCHEMAS["hired_employees"].fieldNames()))
            dims = up.dimension_fields(good)
            for table in up.DIMENSION_TARGETS:
                rows = dims.where(F.col("target_table") == table)
                out.write(table, batch_id, rows.select("upload_id", "id", F.col("label").alias(DIMENSION_LABEL[table])))
        finally:
            lines.unpersist()

    run_until_caught_up(read_upload_stream(spark, source, files_per_trigger), handle, f"{work}/checkpoint")
    return _status(out).where("loads").groupBy("target_table").agg(
        F.count("*").alias("uploads_loaded"), F.sum("lines").cast("long").alias("rows_loaded")
    )


PARTIAL_REPORT_SCHEMA = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("department", T.StringType()), T.StructField("job", T.StringType())]
    + [T.StructField(q, T.LongType()) for q in reports.QUARTERS]
)


def stream_hires_by_quarter(
    spark: SparkSession, source: str, departments: DataFrame, jobs: DataFrame, work: str, year: int = 2021,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """The quarterly report over hire rows of loading uploads as they stream in.

    Each batch adds quarter counts for each of its uploads; the report sums those of
    uploads that load, so rows arriving long after their hire time still count.
    """
    out = BatchOutput(spark, f"{work}/report")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = up.parse_lines(batch.where((F.col("target_table") == "hired_employees") & admitted_file("file_name"))).persist()
        try:
            out.write("_counts", batch_id, up.line_counts(lines))
            hires = reports.joined_hires(up.hire_fields(lines.where("valid")), departments, jobs, year)
            out.write("partials", batch_id, reports.quarter_counts(hires, ["upload_id", "department", "job"]))
        finally:
            lines.unpersist()

    run_until_caught_up(read_upload_stream(spark, source, files_per_trigger), handle, f"{work}/checkpoint")
    partials = out.read("partials", PARTIAL_REPORT_SCHEMA).join(_loading(out), "upload_id", "left_semi")
    return (
        partials.groupBy("department", "job")
        .agg(*[F.sum(q).cast("long").alias(q) for q in reports.QUARTERS])
        .orderBy(F.asc_nulls_first("department"), F.asc_nulls_first("job"))
    )


def stream_hires_by_arrival_day(spark: SparkSession, source: str, work: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Uploads, loading uploads and their lines per UTC arrival date, as uploads stream in."""
    out = BatchOutput(spark, f"{work}/arrivals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write("_counts", batch_id, up.line_counts(up.parse_lines(batch)))

    run_until_caught_up(read_upload_stream(spark, source, files_per_trigger), handle, f"{work}/checkpoint")
    return _status(out).groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count("*").alias("uploads"),
        F.count_if("loads").alias("loaded_uploads"),
        F.sum(F.when(F.col("loads"), F.col("lines")).otherwise(0)).cast("long").alias("loaded_lines"),
    )


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def stream_upload_validation(spark: SparkSession, source: str, work: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Quarantine bad lines of admitted uploads with a known target while they arrive."""
    out = BatchOutput(spark, f"{work}/validation")

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write("quarantine", batch_id, up.quarantine_bad_upload_lines(batch))

    run_until_caught_up(read_upload_stream(spark, source, files_per_trigger), handle, f"{work}/checkpoint")
    return out.read("quarantine", QUARANTINE_SCHEMA).drop("batch")


FINGERPRINT_SCHEMA = T.StructType(
    [f for f in UPLOADS_SCHEMA.fields if f.name not in ("line_no", "line")]
    + [T.StructField(c, T.LongType()) for c in ("lines", "fp1", "fp2")]
)


def stream_dedup_uploads(spark: SparkSession, source: str, work: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Keep each upload whose file was not received before; report kept uploads and their lines.

    Each batch adds its lines and their fingerprints per upload, and reads nothing of
    earlier batches.  The result combines the fingerprints and runs the exact check of
    ``repeated_uploads`` over everything received, so the upload with the earliest
    arrival time is kept even when its lines come last.
    """
    out = BatchOutput(spark, f"{work}/dedup")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            out.write("fingerprints", batch_id, up.file_fingerprints(batch))
            out.write("lines", batch_id, batch.select("upload_id", "line_no", "line"))
        finally:
            batch.unpersist()

    run_until_caught_up(read_upload_stream(spark, source, files_per_trigger), handle, f"{work}/checkpoint")
    whole = checkpointed(up.combined_fingerprints(out.read("fingerprints", FINGERPRINT_SCHEMA)))
    repeats = up.repeated_uploads(out.read("lines", UPLOADS_SCHEMA), whole)
    return whole.join(repeats, "upload_id", "left_anti").select("upload_id", "lines")


WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.TimestampNTZType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("hires", T.LongType()),
    ]
)


def stream_hires_by_week_with_watermark(
    spark: SparkSession, source: str, departments: DataFrame, work: str, lateness: str = "30 days",
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Weekly hires per department from streamed hire lines, dropping rows later than ``lateness``.

    A stateful streaming aggregation: event time is the hire instant, the
    watermark trails the latest hire seen by ``lateness``, and a week's
    state is dropped once the watermark passes it, so state stays bounded
    however long the stream runs.  A row is dropped as late when its week
    lies behind the watermark; Spark decides lateness against the watermark
    of the micro-batch before the previous one, so the first two batches
    drop nothing.  Valid hire lines of admitted files are
    counted; the department name comes from a stream-static join.  Updated
    counts of each batch are written per batch and the latest wins.
    """
    stream = read_upload_stream(spark, source, files_per_trigger)
    lines = up.hire_fields(
        up.parse_lines(stream.where((F.col("target_table") == "hired_employees") & admitted_file("file_name")))
    ).where("valid")
    # Watermarks need an instant type; sessions run in UTC, so the wall clock is kept.
    timed = lines.withColumn("hire_ts", hire_instant("datetime").cast("timestamp")).where(F.col("hire_ts").isNotNull())
    named = timed.join(
        departments.select(F.col("id").alias("department_id"), "department"), "department_id"
    )
    weekly = (
        named.withWatermark("hire_ts", lateness)
        .groupBy(F.window("hire_ts", "7 days", startTime="4 days"), "department_id", "department")
        .agg(F.count("*").alias("hires"))
        .select(F.col("window.start").cast("timestamp_ntz").alias("week_start"), "department_id", "department", "hires")
    )
    out = BatchOutput(spark, f"{work}/weekly")

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write("updates", batch_id, batch)

    query = (
        weekly.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    updates = out.read("updates", WEEKLY_SCHEMA)
    return updates.groupBy("week_start", "department_id", "department").agg(
        F.max_by("hires", "batch").alias("hires")
    )
