"""Runnable jobs: each reads the tables in a data folder and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``.  Jobs that write (appends, backups, restores,
deduplicated or merged tables) never write into ``data_dir``.  What they add or
replace goes to a fresh folder under the session's shared work root
(``spark.checkpoint.dir``), on top of the tables as given.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.functions.files import admitted_file
from hireflow.plans import (
    analytics,
    approx,
    backup,
    backup_history,
    clean_tables,
    flat_hires,
    identity,
    late_hires,
    merged_dimensions,
    modelling,
    quality,
    replay,
    reports,
    requests_log,
    served_reports,
    table_commands,
    uploads,
)
from hireflow.plans.incremental_backup import IncrementalBackups
from hireflow.session import checkpointed, new_work_dir, table_path
from hireflow.sources.catalog_tables import CatalogTables
from hireflow.sources.json_export import json_object
from hireflow.sources.table_store import TableStore
from hireflow.sources.tables import hiring_tables, read_table
from hireflow.streaming import incremental, uploads_stream

REPORT_YEAR = 2021
# Session setting that overrides the report year, e.g. --conf hireflow.report.year=2022.
YEAR_SETTING = "hireflow.report.year"


def report_year(spark: SparkSession) -> int:
    """The year the yearly jobs report on: the session setting, else 2021."""
    return int(spark.conf.get(YEAR_SETTING, str(REPORT_YEAR)))


def _tables(spark: SparkSession, data_dir: str):
    return hiring_tables(spark, data_dir)


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def working_store(spark: SparkSession, data_dir: str, label: str) -> TableStore:
    """A table store on top of the tables in ``data_dir``; changes go to a fresh folder."""
    return TableStore(spark, new_work_dir(spark, label), base=data_dir)


# -- reports -----------------------------------------------------------------

def hires_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hires_by_quarter(*_tables(spark, data_dir), year=report_year(spark))


def departments_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.departments_above_mean(t.hires, t.departments, year=report_year(spark))


def hires_by_quarter_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hires_by_quarter_all_years(*_tables(spark, data_dir))


def departments_above_mean_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.departments_above_mean_all_years(t.hires, t.departments)


def yearly_mean_hires_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.yearly_mean_hires_per_department(t.hires, t.departments)


def department_year_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.department_year_hires(t.hires, t.departments)


def export_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly report as JSON objects, also written as JSON lines to a work folder.

    The report (one row per department and job name) is checkpointed once,
    so the written file and the returned rows come from the same computation.
    """
    report = checkpointed(reports.hires_by_quarter(*_tables(spark, data_dir), year=report_year(spark)))
    out = report.select("department", "job", json_object(report).alias("json"))
    out.select("json").write.mode("errorifexists").text(new_work_dir(spark, "report-json"))
    return out


def reconcile_report_with_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reconcile_report_with_hires(*_tables(spark, data_dir), year=report_year(spark))


def flat_hires_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all hires with the names then in force, one folder per hire year, and return the table."""
    store = TableStore(spark, new_work_dir(spark, "flat-hires"))
    flat = flat_hires.flat_hires(*_tables(spark, data_dir), _uploads(spark, data_dir))
    # A writer sorts its rows by year.  Tasks of a moderate size keep that sort small, however large the files read are.
    store.create("flat_hires", flat.hint("rebalance", "id"), partition_by=("hire_year",))
    return spark.read.schema(flat.schema).parquet(store.path("flat_hires")).select(*flat.columns)


def rebuild_clean_tables_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three tables without double loads and return the quarterly report over them."""
    folder = new_work_dir(spark, "clean-tables")
    clean = clean_tables.rebuild_clean_tables(spark, folder, *_tables(spark, data_dir), _uploads(spark, data_dir))
    return reports.hires_by_quarter(*hiring_tables(spark, clean.root), year=report_year(spark))


def merge_duplicate_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables with repeated departments and jobs merged, and return the hires."""
    folder = new_work_dir(spark, "merged-dimensions")
    return merged_dimensions.merge_duplicate_dimensions(spark, folder, *_tables(spark, data_dir)).read("hired_employees")


# -- analytics ----------------------------------------------------------------

def hires_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.hires_by_month(t.hires, t.departments)


def job_hires_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.job_hires_by_year(t.hires, t.jobs)


def department_hiring_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.department_hiring_rank(t.hires, t.departments)


def top_jobs_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_jobs_per_department(*_tables(spark, data_dir), year=report_year(spark))


def department_job_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.department_job_concentration(*_tables(spark, data_dir), year=report_year(spark))


def distinct_jobs_per_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distinct_jobs_per_department_year(*_tables(spark, data_dir))


def department_hires_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.department_hires_yoy_growth(t.hires, t.departments)


def department_hire_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.department_hire_share(t.hires, t.departments)


def department_quarter_over_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.department_quarter_over_quarter(t.hires, t.departments)


def cumulative_hires_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.cumulative_hires_by_department(t.hires, t.departments)


def rolling_30_day_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.rolling_30_day_hires(t.hires, t.departments)


def median_daily_hires_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.median_daily_hires_by_department(t.hires, t.departments, year=report_year(spark))


def hiring_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.hiring_spike_days(t.hires, t.departments, year=report_year(spark))


def departments_without_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.departments_without_hires(t.hires, t.departments, year=report_year(spark))


def jobs_without_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.jobs_without_hires(t.hires, t.jobs, year=report_year(spark))


def hire_time_span_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hire_time_span_by_department(_tables(spark, data_dir).hires)


def hires_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hires_by_weekday_hour(_tables(spark, data_dir).hires)


def first_hire_per_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.first_hire_per_department_job(_tables(spark, data_dir).hires)


def hires_rollup_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hires_rollup_department_job(*_tables(spark, data_dir), year=report_year(spark))


def hires_rollup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hires_rollup_time(*_tables(spark, data_dir))


def longest_hiring_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.longest_hiring_gap(_tables(spark, data_dir).hires)


def hires_per_employee_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hires_per_employee_id(_tables(spark, data_dir).hires)


# -- data quality -------------------------------------------------------------

def exact_duplicate_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_hires(_tables(spark, data_dir).hires)


def conflicting_hire_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_hire_ids(_tables(spark, data_dir).hires)


def distinct_hired_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated fact table to a work folder and return it."""
    store = TableStore(spark, new_work_dir(spark, "distinct-hires"))
    store.create("hired_employees", quality.distinct_hired_employees(_tables(spark, data_dir).hires))
    return store.read("hired_employees")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_null_profile(*_tables(spark, data_dir))


def name_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.name_anomalies(_tables(spark, data_dir).hires)


def possible_duplicate_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.possible_duplicate_hires(_tables(spark, data_dir).hires)


def duplicate_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.duplicate_dimension_ids(t.departments, t.jobs)


def shared_dimension_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.shared_dimension_names(t.departments, t.jobs)


def near_duplicate_dimension_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.near_duplicate_dimension_names(t.departments, t.jobs)


def orphan_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_hires(*_tables(spark, data_dir))


def parse_hire_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_hire_times(_tables(spark, data_dir).hires)


def invalid_hire_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_hire_times(_tables(spark, data_dir).hires)


def backup_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.backup_schema_violations(_tables(spark, data_dir).hires)


def hire_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.hire_identity_clusters(_tables(spark, data_dir).hires)


# -- approximate and sampled ---------------------------------------------------

def approx_distinct_names_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_names_per_department(_tables(spark, data_dir).hires)


def approx_daily_hire_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return approx.approx_daily_hire_quantiles(t.hires, t.departments, year=report_year(spark))


def approx_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_jobs(_tables(spark, data_dir).hires)


def sample_hires_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_hires_by_department(read_table(spark, data_dir, "hired_employees"))


# -- uploads ------------------------------------------------------------------

def admitted_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.admitted_upload_files(_uploads(spark, data_dir))


def parse_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.parse_upload_lines(_uploads(spark, data_dir))


def upload_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_batch_summary(_uploads(spark, data_dir))


def quarantine_bad_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bad lines to a quarantine table and return it."""
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    store.create("quarantine", uploads.quarantine_bad_upload_lines(_uploads(spark, data_dir)))
    return store.read("quarantine")


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.repeated_uploads(_uploads(spark, data_dir))


def upload_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_arrival_lag(_uploads(spark, data_dir))


def late_rows_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.late_rows_by_quarter(_uploads(spark, data_dir))


def dimension_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return uploads.dimension_label_history(t.departments, t.jobs, _uploads(spark, data_dir))


def estimate_unreported_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_hires.estimate_unreported_hires(_uploads(spark, data_dir))


def append_hires_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the loading hire uploads to the fact table; return the appended rows.

    Fails when no CSV file was uploaded for the table; files that do not load append no rows.
    """
    up = _uploads(spark, data_dir)
    if up.where(admitted_file("file_name") & (F.col("target_table") == "hired_employees")).isEmpty():
        raise FileNotFoundError("no CSV file was uploaded for hired_employees")
    staged = TableStore(spark, new_work_dir(spark, "append-hires-batch"))
    staged.create("batch", uploads.hire_rows_to_append(up))
    batch = staged.read("batch")
    store = working_store(spark, data_dir, "append-hires")
    store.append("hired_employees", batch)
    return batch


def append_dimension_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append loading department and job uploads to those tables; return the rows."""
    up = _uploads(spark, data_dir)
    store = working_store(spark, data_dir, "append-dims")
    staged = TableStore(spark, new_work_dir(spark, "append-dims-batch"))
    staged.create("batch", uploads.dimension_rows_to_append(up))
    batch = staged.read("batch")
    for table, label in (("departments", "department"), ("jobs", "job")):
        store.append(table, batch.where(F.col("target_table") == table).select("id", F.col("label").alias(label)))
    return batch


def merge_dimension_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert department uploads into departments and return the merged table."""
    store = working_store(spark, data_dir, "merge-departments")
    merged = uploads.merge_dimension_uploads(store.read("departments"), _uploads(spark, data_dir))
    store.replace("departments", merged)
    return store.read("departments")


# -- backup and restore --------------------------------------------------------

def backup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, data_dir)
    return backup.backup_table(store, "hired_employees", new_work_dir(spark, "backups"), "hired_employees_backup")


def restore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the fact table, append the uploads to it, then restore it from the backup."""
    store = working_store(spark, data_dir, "restore")
    root = new_work_dir(spark, "backups")
    backup.backup_table(store, "hired_employees", root, "before_uploads")
    rows = uploads.hire_rows_to_append(_uploads(spark, data_dir)).drop("upload_id", "line_no")
    store.append("hired_employees", rows)
    return backup.restore_table(store, "hired_employees", root, "before_uploads")


def incremental_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the fact table, then load the hire uploads month by month with a backup of what each month added."""
    staged = TableStore(spark, new_work_dir(spark, "monthly-hires"))
    staged.create("batches", uploads.monthly_hire_rows(_uploads(spark, data_dir)), partition_by=("month",))
    store = working_store(spark, data_dir, "monthly-loads")
    backups = IncrementalBackups(store, "hired_employees", new_work_dir(spark, "backups"))
    backups.backup("hired_employees_base")
    batches = staged.read("batches")
    for name in sorted(n for n in staged.files.names(staged.path("batches")) if n.startswith("month=")):
        month = name.removeprefix("month=")
        store.append("hired_employees", batches.where(F.col("month") == int(month)))
        backups.backup(f"hired_employees_{month}")
    return backups.sizes()


def named_table_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables in a new catalog database, then append, back up and restore them by name.

    The database stays, so that its tables can be used afterwards.
    """
    database = f"hiring_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{new_work_dir(spark, database)}'")
    tables = CatalogTables(spark, database)
    for name in backup.HIRING_TABLES:
        tables.create(name, read_table(spark, data_dir, name))
    return table_commands.load_with_safety_copies(tables, _uploads(spark, data_dir), new_work_dir(spark, "backups"))


def backup_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, data_dir)
    return backup.backup_all_tables(store, new_work_dir(spark, "backups"), _dt.date.today())


def backup_roundtrip_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    store = working_store(spark, data_dir, "roundtrip")
    return backup.backup_roundtrip_diff(
        store, "hired_employees", new_work_dir(spark, "backups"), "roundtrip", "hired_employees_restored"
    )


# -- request log --------------------------------------------------------------

def unsafe_backup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_log.unsafe_backup_names(_requests(spark, data_dir))


def missing_restore_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_log.missing_restore_sources(_requests(spark, data_dir))


def report_counts_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_log.report_counts_by_route(_requests(spark, data_dir))


# -- streaming and incremental loads --------------------------------------------

def _uploads_source(data_dir: str) -> str:
    return table_path(data_dir, "uploads")


def stream_uploads_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads_stream.stream_uploads_to_tables(spark, _uploads_source(data_dir), new_work_dir(spark, "stream-tables"))


def stream_hires_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return uploads_stream.stream_hires_by_quarter(
        spark, _uploads_source(data_dir), t.departments, t.jobs, new_work_dir(spark, "stream-report"), report_year(spark)
    )


def stream_hires_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads_stream.stream_hires_by_arrival_day(spark, _uploads_source(data_dir), new_work_dir(spark, "stream-arrivals"))


def stream_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads_stream.stream_upload_validation(spark, _uploads_source(data_dir), new_work_dir(spark, "stream-validation"))


def stream_dedup_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads_stream.stream_dedup_uploads(spark, _uploads_source(data_dir), new_work_dir(spark, "stream-dedup"))


def stream_hires_by_week_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads_stream.stream_hires_by_week_with_watermark(
        spark, _uploads_source(data_dir), _tables(spark, data_dir).departments, new_work_dir(spark, "stream-weekly")
    )


def _midpoint(uploads_df: DataFrame):
    """Median arrival time (one scalar), used to load in two runs."""
    q = uploads_df.select(F.unix_micros(F.col("received_at").cast("timestamp")).alias("us")).approxQuantile("us", [0.5], 0.01)
    if not q:
        return None
    return _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=int(q[0]))


def ingest_uploads_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads in two runs (up to the median arrival, then the rest) and return the ledger."""
    up_df = _uploads(spark, data_dir)
    t = _tables(spark, data_dir)
    loader = incremental.IncrementalLoader(spark, new_work_dir(spark, "ingest"))
    loader.seed({"hired_employees": t.hires, "departments": t.departments, "jobs": t.jobs})
    loader.run(up_df, _midpoint(up_df))
    return incremental.ingest_uploads_incremental(loader, up_df)


def incremental_hires_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the fact table's report, then fold in hire uploads in two runs."""
    up_df = _uploads(spark, data_dir)
    t = _tables(spark, data_dir)
    rep = incremental.IncrementalReport(spark, new_work_dir(spark, "incremental-report"), t.departments, t.jobs, report_year(spark))
    rep.start(t.hires)
    rep.run(up_df, _midpoint(up_df))
    rep.run(up_df)
    return rep.report()


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final contents of the three tables after applying the request log in order."""
    t = _tables(spark, data_dir)
    return replay.replay_requests(_requests(spark, data_dir), _uploads(spark, data_dir), t.hires, t.departments, t.jobs)


def department_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return modelling.department_profile_clusters(t.hires, t.departments)


def forecast_department_quarter_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return modelling.forecast_department_quarter_hires(t.hires, t.departments)


def job_title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.job_title_families(_tables(spark, data_dir).jobs)


def bad_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.bad_line_reasons(_uploads(spark, data_dir))


def restore_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.restore_lineage(_requests(spark, data_dir))


def stored_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    tables = {"hired_employees": t.hires, "departments": t.departments, "jobs": t.jobs}
    return backup_history.stored_backups(_requests(spark, data_dir), _uploads(spark, data_dir), tables)


def uploads_lost_to_restores(spark: SparkSession, data_dir: str) -> DataFrame:
    return backup_history.uploads_lost_to_restores(_requests(spark, data_dir), _uploads(spark, data_dir))


def reports_as_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each logged report call returned, to explain figures that were handed out earlier."""
    return served_reports.reports_as_served(
        _requests(spark, data_dir), _uploads(spark, data_dir), *_tables(spark, data_dir), year=report_year(spark)
    )
