"""Structured Streaming of CSV files landing in a folder into a table.

Files whose last extension is ``csv`` (any case) are read as text as they
land, each line tagged with its file.  Every micro-batch is checked file by
file with the same position-based line parser as the upload log: a file
with one bad line loads nothing, the others append all their rows.  Output
goes to a ``batch=<id>`` folder per micro-batch, overwritten on replay, and
the checkpoint records which files were read, so each file loads exactly
once across restarts.  A file is assumed to be complete when it appears in
the folder (written elsewhere and moved in).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hireflow.plans import uploads as up
from hireflow.schemas import TABLE_SCHEMAS
from hireflow.sources.csv_files import CSV_FILE_GLOB
from hireflow.streaming.batch_output import BatchOutput
from hireflow.streaming.uploads_stream import run_until_caught_up

# Text taken per micro-batch.  Uploaded files are small, so a limit on their number would make
# thousands of batches of a few kilobytes each.
BYTES_PER_TRIGGER = 256 << 20

FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("bad_lines", T.LongType()),
        T.StructField("loaded", T.BooleanType()),
    ]
)


def stream_csv_files_to_table(
    spark: SparkSession, folder: str, table: str, work: str, files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append every loadable CSV file landing in ``folder`` to ``table``.

    A micro-batch takes ``BYTES_PER_TRIGGER`` bytes of files, or ``files_per_trigger`` files if given.
    Returns (rows, files): the appended rows, read from ``<work>/tables``,
    and one row per file seen with its line counts and whether it loaded.
    """
    schema = TABLE_SCHEMAS[table]
    out = BatchOutput(spark, f"{work}/tables")
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    lines = (
        spark.readStream.option("pathGlobFilter", CSV_FILE_GLOB)
        .option(*limit)
        .text(folder)
        .select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        as_uploads = batch.select(
            F.xxhash64("file_name").alias("upload_id"),
            "file_name",
            F.lit(table).alias("target_table"),
            F.lit(None).cast("timestamp_ntz").alias("received_at"),
            F.lit(None).cast("int").alias("line_no"),
            "line",
        )
        parsed = up.parse_lines(as_uploads).persist()
        try:
            status = up.upload_status(parsed)
            ok = parsed.join(status.where("loads").select("upload_id"), "upload_id", "left_semi")
            if table == "hired_employees":
                rows = up.hire_fields(ok).select(*schema.fieldNames())
            else:
                rows = up.dimension_fields(ok).select("id", F.col("label").alias(schema.fieldNames()[1]))
            out.write(table, batch_id, rows)
            out.write(
                "_files", batch_id,
                status.select("file_name", "lines", "bad_lines", F.col("loads").alias("loaded")),
            )
        finally:
            parsed.unpersist()

    run_until_caught_up(lines, handle, f"{work}/checkpoint")
    return out.read(table, schema).drop("batch"), out.read("_files", FILES_SCHEMA).drop("batch")
