"""Uploaded CSV files: admission, parsing, validation and loading.

The ``uploads`` log keeps every received file one line per row.  A file is
admitted when its last extension is ``csv`` in any case.  Each line is
parsed by position under its target table's fixed layout -- five fields for
``hired_employees`` (id, name, datetime, department_id, job_id), two for
``departments`` and ``jobs`` (id, label).  One bad line (wrong number of
fields, broken quotes, or an integer field that is not a base-10 64-bit
integer) stops the whole upload from loading.

Parsing is a projection of built-in expressions.  Per-upload status is one
aggregation keyed by ``upload_id`` with partial counts; lines meet their
upload's status in a semi-join that adaptive execution turns into a
broadcast when the status table is small, so one very large upload is still
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.functions.csv_line import integer_ok, integer_value, parsed_fields
from hireflow.functions.files import admitted_file
from hireflow.functions.hire_time import hire_instant
from hireflow.schemas import DIMENSION_LABEL

# Tables an upload may name as its target.
KNOWN_TARGETS = ("hired_employees", "departments", "jobs")
DIMENSION_TARGETS = ("departments", "jobs")
# Number of fields per line and positions (0-based) of integer fields, per target table.
FIELD_COUNT = {"hired_employees": 5, "departments": 2, "jobs": 2}
INTEGER_FIELDS = {"hired_employees": (0, 3, 4), "departments": (0,), "jobs": (0,)}


def known_target(col: str = "target_table") -> Column:
    return F.coalesce(F.col(col).isin(*KNOWN_TARGETS), F.lit(False))


def _per_target(values: dict[str, Column]) -> Column:
    out = None
    for target, v in values.items():
        out = (F.when(F.col("target_table") == target, v) if out is None else out.when(F.col("target_table") == target, v))
    return out


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Every upload line with admission, field values, validity and a reason for bad lines.

    Adds ``admitted``, ``known``, ``fields`` (array of values, NULL for a
    malformed line), ``valid`` and ``reason`` (NULL for a good line).  Lines
    of unknown targets are never valid.

    The parsed values are emitted by a one-row generator (``inline``), which
    the optimizer cannot push filters through: later filters on parsed
    fields (hire times, years) then read the parsed values instead of
    repeating the line's regular expressions once per use.
    """
    df = (
        uploads.withColumn("admitted", admitted_file("file_name"))
        .withColumn("known", known_target())
        .withColumn("__fields", parsed_fields(F.col("line")))
    )
    fields = F.col("__fields")
    n = F.size(fields)
    expected = _per_target({t: F.lit(c) for t, c in FIELD_COUNT.items()})
    ints_ok = _per_target(
        {
            t: reduce(lambda a, b: a & b, [integer_ok(F.get(fields, i)) for i in pos])
            for t, pos in INTEGER_FIELDS.items()
        }
    )
    reason = (
        F.when(~F.col("known"), F.lit("unknown_target"))
        .when(fields.isNull(), F.lit("malformed_quotes"))
        .when(n != expected, F.lit("field_count"))
        .when(~ints_ok, F.lit("bad_integer"))
    )
    parsed = F.struct(fields.alias("fields"), reason.alias("reason"))
    out = df.select("*", F.inline(F.array(parsed))).drop("__fields")
    return out.withColumn("valid", F.col("reason").isNull())


def _field(i: int) -> Column:
    """Value of field ``i`` of a valid line, else NULL."""
    return F.when(F.col("valid"), F.get("fields", i))


def hire_fields(lines: DataFrame) -> DataFrame:
    """Typed hire columns of parsed lines; all NULL for an invalid line."""
    return lines.select(
        "*",
        integer_value(_field(0)).alias("id"),
        _field(1).alias("name"),
        _field(2).alias("datetime"),
        integer_value(_field(3)).alias("department_id"),
        integer_value(_field(4)).alias("job_id"),
    )


def dimension_fields(lines: DataFrame) -> DataFrame:
    """Typed dimension columns (id, label) of parsed lines; NULL for an invalid line."""
    return lines.select("*", integer_value(_field(0)).alias("id"), _field(1).alias("label"))


def admitted_upload_files(uploads: DataFrame) -> DataFrame:
    """Per upload: its file name and whether that name admits it."""
    per = uploads.groupBy("upload_id").agg(F.any_value("file_name").alias("file_name"))
    return per.withColumn("admitted", admitted_file("file_name"))


def line_counts(lines: DataFrame) -> DataFrame:
    """Per upload: what describes it, its lines and how many of them are invalid."""
    return lines.groupBy("upload_id").agg(
        F.any_value("target_table").alias("target_table"),
        F.any_value("file_name").alias("file_name"),
        F.any_value("received_at").alias("received_at"),
        F.count("*").alias("lines"),
        F.count_if(~F.col("valid")).alias("invalid_lines"),
    )


def status_of(counts: DataFrame) -> DataFrame:
    """One row per upload from its ``line_counts``, which may come in several parts."""
    per = counts.groupBy("upload_id").agg(
        *[F.any_value(c).alias(c) for c in ("target_table", "file_name", "received_at")],
        *[F.sum(c).alias(c) for c in ("lines", "invalid_lines")],
    )
    per = per.withColumn("admitted", admitted_file("file_name")).withColumn("known", known_target())
    judged = F.col("admitted") & F.col("known")
    per = per.withColumn("bad_lines", F.when(judged, F.col("invalid_lines")).otherwise(F.lit(0).cast("long")))
    return per.withColumn("loads", judged & (F.col("bad_lines") == 0)).drop("invalid_lines")


def upload_status(lines: DataFrame) -> DataFrame:
    """One row per upload: admitted, known, lines, bad lines and whether it loads."""
    return status_of(line_counts(lines))


def upload_batch_summary(uploads: DataFrame) -> DataFrame:
    """Per upload: admitted, known target, line count, bad lines and whether it loads."""
    return upload_status(parse_lines(uploads)).select(
        "upload_id", "target_table", "admitted", "known", "lines", "bad_lines", "loads"
    )


def loading_lines(uploads: DataFrame, targets: tuple[str, ...]) -> DataFrame:
    """Parsed lines of uploads to ``targets`` that load (admitted, known target, no bad line)."""
    scoped = uploads.where(F.col("target_table").isin(*targets) & admitted_file("file_name"))
    lines = parse_lines(scoped)
    ok = upload_status(lines).where("loads").select("upload_id")
    return lines.join(ok, "upload_id", "left_semi")


def parse_upload_lines(uploads: DataFrame) -> DataFrame:
    """Typed fields of every line of admitted ``hired_employees`` uploads, with validity."""
    scoped = uploads.where((F.col("target_table") == "hired_employees") & admitted_file("file_name"))
    return hire_fields(parse_lines(scoped)).select(
        "upload_id", "line_no", "valid", "id", "name", "datetime", "department_id", "job_id"
    )


def hire_rows_to_append(uploads: DataFrame) -> DataFrame:
    """Rows that loading uploads add to ``hired_employees``, keyed by upload and line."""
    lines = hire_fields(loading_lines(uploads, ("hired_employees",)))
    return lines.select("upload_id", "line_no", "id", "name", "datetime", "department_id", "job_id")


def monthly_hire_rows(uploads: DataFrame) -> DataFrame:
    """Rows that loading uploads add to ``hired_employees``, with the ``month`` of their arrival (yyyymm)."""
    lines = hire_fields(loading_lines(uploads, ("hired_employees",)))
    month = F.year("received_at") * 100 + F.month("received_at")
    return lines.select("id", "name", "datetime", "department_id", "job_id", month.alias("month"))


def dimension_rows_to_append(uploads: DataFrame) -> DataFrame:
    """Rows that loading uploads add to ``departments`` or ``jobs``."""
    lines = dimension_fields(loading_lines(uploads, DIMENSION_TARGETS))
    return lines.select("upload_id", "line_no", "target_table", "id", "label")


def quarantine_bad_upload_lines(uploads: DataFrame) -> DataFrame:
    """Bad lines of admitted uploads with a known target, with a short reason."""
    scoped = uploads.where(F.col("target_table").isin(*KNOWN_TARGETS) & admitted_file("file_name"))
    bad = parse_lines(scoped).where(~F.col("valid"))
    return bad.select("upload_id", "line_no", "target_table", "line", "reason")


def bad_line_reasons(uploads: DataFrame) -> DataFrame:
    """Bad lines and the uploads they block, per target table and reason."""
    bad = quarantine_bad_upload_lines(uploads)
    return bad.groupBy("target_table", "reason").agg(
        F.count("*").alias("bad_lines"), F.count_distinct("upload_id").alias("uploads")
    )


def file_fingerprints(uploads: DataFrame) -> DataFrame:
    """Per upload: file name, target, line count and two order-aware content hashes.

    Each line is hashed with its line number and the hashes are combined
    with XOR, an aggregate that needs no sorting or collecting of lines.
    """
    return uploads.groupBy("upload_id").agg(
        F.any_value("file_name").alias("file_name"),
        F.any_value("target_table").alias("target_table"),
        F.any_value("received_at").alias("received_at"),
        F.count("*").alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("fp1"),
        F.bit_xor(F.hash("line", "line_no").cast("long")).alias("fp2"),
    )


FILE_KEY = ["file_name", "target_table", "lines", "fp1", "fp2"]


def combined_fingerprints(parts: DataFrame) -> DataFrame:
    """Fingerprints of whole uploads from those of their parts."""
    return parts.groupBy("upload_id").agg(
        *[F.any_value(c).alias(c) for c in ("file_name", "target_table", "received_at")],
        F.sum("lines").alias("lines"),
        *[F.bit_xor(c).alias(c) for c in ("fp1", "fp2")],
    )


def repeated_uploads(uploads: DataFrame, fingerprints: DataFrame | None = None) -> DataFrame:
    """Uploads that repeat an earlier upload's file exactly, with the earliest such upload.

    Candidates share a fingerprint; every candidate is then checked line by
    line against the earliest upload of its group, so a hash collision can
    never report two different files as the same.  ``fingerprints`` saves
    hashing the lines when their ``file_fingerprints`` are known.
    """
    fp = file_fingerprints(uploads) if fingerprints is None else fingerprints
    first = fp.groupBy(*FILE_KEY).agg(
        F.min_by("upload_id", F.struct("received_at", "upload_id")).alias("first_upload_id"),
        F.count("*").alias("copies"),
    ).where(F.col("copies") >= 2)
    cand = fp.join(first, FILE_KEY).where(F.col("upload_id") != F.col("first_upload_id"))
    cand = cand.select("upload_id", "first_upload_id", "lines")
    mine = uploads.select("upload_id", "line_no", "line").join(cand.select("upload_id", "first_upload_id"), "upload_id")
    theirs = uploads.select(
        F.col("upload_id").alias("first_upload_id"), "line_no", F.col("line").alias("first_line")
    )
    same = (
        mine.join(theirs, ["first_upload_id", "line_no"])
        .where(F.col("line") == F.col("first_line"))
        .groupBy("upload_id", "first_upload_id")
        .agg(F.count("*").alias("same_lines"))
    )
    return (
        cand.join(same, ["upload_id", "first_upload_id"])
        .where(F.col("same_lines") == F.col("lines"))
        .select("upload_id", "first_upload_id")
    )


def upload_arrival_lag(uploads: DataFrame) -> DataFrame:
    """Per hire upload: lines with a valid time and the smallest and largest arrival lag in days."""
    scoped = uploads.where((F.col("target_table") == "hired_employees") & admitted_file("file_name"))
    lines = hire_fields(parse_lines(scoped)).where("valid")
    lines = lines.withColumn("hire_ts", hire_instant("datetime")).where(F.col("hire_ts").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("hire_ts"), F.col("received_at")) / F.lit(86_400_000_000.0)
    return lines.groupBy("upload_id").agg(
        F.count("*").alias("timed_lines"), F.min(lag).alias("min_lag_days"), F.max(lag).alias("max_lag_days")
    )


def late_rows_by_quarter(uploads: DataFrame) -> DataFrame:
    """Loaded hire rows that arrive after their hire quarter has closed, per hire quarter."""
    rows = hire_fields(loading_lines(uploads, ("hired_employees",)))
    rows = rows.withColumn("hire_ts", hire_instant("datetime")).where(F.col("hire_ts").isNotNull())
    closes = F.add_months(F.trunc(F.to_date("hire_ts"), "quarter"), 3).cast("timestamp_ntz")
    late = rows.where(F.col("received_at") >= closes)
    return late.groupBy(
        F.year("hire_ts").cast("int").alias("year"), F.quarter("hire_ts").cast("int").alias("quarter")
    ).agg(F.count("*").alias("late_rows"), F.count_distinct("upload_id").alias("uploads"))


def latest_labels(uploads: DataFrame, targets: tuple[str, ...] = DIMENSION_TARGETS) -> DataFrame:
    """The latest uploaded label per dimension id: greatest arrival, then upload, then line."""
    rows = dimension_fields(loading_lines(uploads, targets)).where(F.col("id").isNotNull())
    return rows.groupBy("target_table", "id").agg(
        F.max_by("label", F.struct("received_at", "upload_id", "line_no")).alias("label")
    )


def department_updates(uploads: DataFrame) -> DataFrame:
    """The latest uploaded label per department id."""
    return latest_labels(uploads, ("departments",)).select("id", F.col("label").alias("department"))


def merge_dimension_uploads(departments: DataFrame, uploads: DataFrame) -> DataFrame:
    """Departments upserted by id with uploaded labels; the latest upload wins.

    Rows whose id has no update stay as they are, repeats included; each
    updated id appears once.  Applying the same uploads again changes nothing.
    """
    updates = department_updates(uploads)
    kept = departments.select("id", "department").join(updates.select("id"), "id", "left_anti")
    return kept.unionByName(updates)


def dimension_label_history(departments: DataFrame, jobs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every label each dimension id has carried, with a version by arrival (table rows first)."""
    base = departments.select(
        F.lit("departments").alias("table_name"), "id", F.col(DIMENSION_LABEL["departments"]).alias("label")
    ).unionByName(jobs.select(F.lit("jobs").alias("table_name"), "id", F.col(DIMENSION_LABEL["jobs"]).alias("label")))
    base = base.withColumn("arrival", F.lit(None).cast("timestamp_ntz"))
    loaded = dimension_fields(loading_lines(uploads, DIMENSION_TARGETS)).select(
        F.col("target_table").alias("table_name"), "id", "label", F.col("received_at").alias("arrival")
    )
    hist = base.unionByName(loaded).where(F.col("id").isNotNull()).distinct()
    w = Window.partitionBy("table_name", "id").orderBy(F.asc_nulls_first("arrival"))
    return hist.withColumn("version", F.dense_rank().over(w).cast("int"))
