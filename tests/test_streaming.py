"""Streaming and incremental loads: batching, restarts and exactly-once results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hireflow.plans import reports, uploads as up
from hireflow.sources.tables import hiring_tables, read_table
from hireflow.streaming import incremental, uploads_stream
from tests.helpers import bag


def land_in_pieces(spark, small_dir, folder, pieces=3):
    """Write the uploads table as several files in arrival order, one write per piece."""
    uploads = read_table(spark, small_dir, "uploads")
    ids = sorted(r.upload_id for r in uploads.select("upload_id").distinct().collect())
    step = max(1, len(ids) // pieces)
    cuts = [ids[i] for i in range(0, len(ids), step)][1:pieces] + [ids[-1] + 1]
    lo = ids[0]
    for i, hi in enumerate(cuts):
        uploads.where((F.col("upload_id") >= lo) & (F.col("upload_id") < hi)).coalesce(1).write.parquet(
            os.path.join(folder, f"piece-{i}")
        )
        lo = hi
    return uploads


def land_scattered(spark, small_dir, folder, pieces=3):
    """Write the uploads table as several files that each hold some lines of every upload."""
    uploads = read_table(spark, small_dir, "uploads")
    for i in range(pieces):
        part = uploads.where(F.pmod(F.xxhash64("upload_id", "line_no"), F.lit(pieces)) == i)
        part.coalesce(1).write.parquet(os.path.join(folder, f"piece-{i}"))
    return uploads


either_landing = pytest.mark.parametrize("land", [land_in_pieces, land_scattered])


def test_uploads_are_judged_by_lines_of_all_batches(spark, scratch):
    # Made-up uploads.  Upload 1 has its bad line in the second file.  Upload 3 repeats
    # upload 2, whose lines come later though it was received earlier.
    def line(upload_id, day, line_no, text):
        return (upload_id, "jobs.csv", "jobs", dt.datetime(2021, 7, day), line_no, text)

    files = {
        "a": [line(1, 1, 1, "1,good"), line(3, 3, 1, "2,x"), line(3, 3, 2, "3,y"), line(2, 2, 2, "3,y")],
        "b": [line(1, 1, 2, "bad,line"), line(2, 2, 1, "2,x")],
    }
    landing = os.path.join(scratch, "landing")
    for name, rows in files.items():
        spark.createDataFrame(rows, uploads_stream.UPLOADS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
    source = os.path.join(landing, "*")

    work = os.path.join(scratch, "tables")
    report = uploads_stream.stream_uploads_to_tables(spark, source, work, files_per_trigger=1)
    assert [tuple(r) for r in report.collect()] == [("jobs", 2, 4)]
    assert bag(uploads_stream.loaded_table(spark, work, "jobs").collect()) == bag([(2, "x"), (3, "y")] * 2)

    days = uploads_stream.stream_hires_by_arrival_day(spark, source, os.path.join(scratch, "days"), files_per_trigger=1)
    assert bag(days.collect()) == bag([(dt.date(2021, 7, 1), 1, 0, 0), (dt.date(2021, 7, 2), 1, 1, 2), (dt.date(2021, 7, 3), 1, 1, 2)])

    kept = uploads_stream.stream_dedup_uploads(spark, source, os.path.join(scratch, "kept"), files_per_trigger=1)
    assert bag(kept.collect()) == bag([(1, 2), (2, 2)])


@either_landing
def test_stream_to_tables_matches_batch_and_survives_restart(spark, small_dir, scratch, land):
    landing = os.path.join(scratch, "landing")
    land(spark, small_dir, landing)
    source = os.path.join(landing, "*")
    work = os.path.join(scratch, "work")
    first = bag(uploads_stream.stream_uploads_to_tables(spark, source, work, files_per_trigger=1).collect())
    again = bag(uploads_stream.stream_uploads_to_tables(spark, source, work, files_per_trigger=1).collect())
    uploads = read_table(spark, small_dir, "uploads")
    status = up.upload_status(up.parse_lines(uploads)).where("loads")
    expect = bag(
        status.groupBy("target_table").agg(F.count("*"), F.sum("lines").cast("long")).collect()
    )
    assert first == expect and again == expect


@either_landing
def test_stream_report_equals_batch_report(spark, small_dir, scratch, land):
    landing = os.path.join(scratch, "landing")
    uploads = land(spark, small_dir, landing)
    t = hiring_tables(spark, small_dir)
    got = uploads_stream.stream_hires_by_quarter(
        spark, os.path.join(landing, "*"), t.departments, t.jobs, os.path.join(scratch, "w"), files_per_trigger=1
    ).collect()
    rows = up.hire_rows_to_append(uploads)
    expect = reports.hires_by_quarter(rows, t.departments, t.jobs, 2021).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expect]


@either_landing
def test_stream_dedup_across_batches(spark, small_dir, scratch, land):
    landing = os.path.join(scratch, "landing")
    uploads = land(spark, small_dir, landing)
    got = {r.upload_id for r in uploads_stream.stream_dedup_uploads(
        spark, os.path.join(landing, "*"), os.path.join(scratch, "w"), files_per_trigger=1
    ).collect()}
    repeats = {r.upload_id for r in up.repeated_uploads(uploads).collect()}
    every = {r.upload_id for r in uploads.select("upload_id").distinct().collect()}
    assert got == every - repeats


def test_incremental_loader_restart_equals_single_run(spark, small_dir, scratch):
    uploads = read_table(spark, small_dir, "uploads")
    t = hiring_tables(spark, small_dir)
    seed = {"hired_employees": t.hires, "departments": t.departments, "jobs": t.jobs}
    one = incremental.IncrementalLoader(spark, os.path.join(scratch, "one"))
    one.seed(seed)
    one.run(uploads)
    two = incremental.IncrementalLoader(spark, os.path.join(scratch, "two"))
    two.seed(seed)
    two.run(uploads, until=dt.datetime(2021, 6, 1))
    two.run(uploads, until=dt.datetime(2021, 6, 1))
    two.run(uploads)
    assert two.run(uploads) == 0
    for name in ("hired_employees", "departments", "jobs"):
        assert bag(one.table(name).collect()) == bag(two.table(name).collect())
    led = two.ledger()
    assert led.count() == led.select("upload_id").distinct().count()


def test_incremental_report_equals_full_recompute(spark, small_dir, scratch):
    uploads = read_table(spark, small_dir, "uploads")
    t = hiring_tables(spark, small_dir)
    rep = incremental.IncrementalReport(spark, os.path.join(scratch, "r"), t.departments, t.jobs)
    rep.start(t.hires)
    rep.run(uploads, until=dt.datetime(2021, 3, 1))
    rep.run(uploads)
    rep.run(uploads)
    rows = up.hire_rows_to_append(uploads).drop("upload_id", "line_no")
    expect = reports.hires_by_quarter(t.hires.unionByName(rows), t.departments, t.jobs, 2021).collect()
    assert [tuple(r) for r in rep.report().collect()] == [tuple(r) for r in expect]


def test_stopped_report_run_loses_and_repeats_nothing(spark, small_dir, scratch, monkeypatch):
    uploads = read_table(spark, small_dir, "uploads")
    t = hiring_tables(spark, small_dir)

    def report():
        return incremental.IncrementalReport(spark, os.path.join(scratch, "r"), t.departments, t.jobs)

    report().start(t.hires)
    assert report().run(uploads, until=dt.datetime(2021, 3, 1)) > 0
    before = bag(report().report().collect())
    with monkeypatch.context() as broken:
        # As if the process ended when all tables were written and none was published.
        broken.setattr(incremental.HadoopFiles, "rename", lambda *_: (_ for _ in ()).throw(OSError("made-up stop")))
        broken.setattr(incremental.HadoopFiles, "delete_own", lambda *_: None)
        with pytest.raises(OSError):
            report().run(uploads)
    assert bag(report().report().collect()) == before
    report().start(t.hires)
    assert report().run(uploads) > 0 and report().run(uploads) == 0
    rows = up.hire_rows_to_append(uploads)
    whole = reports.hires_by_quarter(t.hires.unionByName(rows.select(*t.hires.columns)), t.departments, t.jobs, 2021)
    assert bag(report().report().collect()) == bag(whole.collect())

    # The report as it stood after an upload has the rows of all uploads up to that one.
    order = [r.upload_id for r in report().ledger().orderBy("received_at", "upload_id").collect()]
    middle = order[len(order) // 2]
    part = rows.where(rows.upload_id.isin(order[: order.index(middle) + 1])).select(*t.hires.columns)
    expect = reports.hires_by_quarter(t.hires.unionByName(part), t.departments, t.jobs, 2021)
    got = report().report(after_upload=middle)
    assert bag(got.collect()) == bag(expect.collect())


def test_weekly_stream_drops_rows_behind_the_watermark(spark, scratch):
    from hireflow.schemas import DEPARTMENTS

    # Made-up uploads: two files arriving one after the other.
    def upload(upload_id, lines):
        return [
            (upload_id, f"h{upload_id}.csv", "hired_employees", dt.datetime(2021, 7, 1), i + 1, line)
            for i, line in enumerate(lines)
        ]

    files = {
        "a": upload(1, ["1,a,2021-06-01T09:00:00Z,7,1", "2,b,2021-06-02T09:00:00Z,7,1", "3,c,2021-06-20T09:00:00Z,8,1"]),
        "b": upload(2, ["4,d,2021-06-21T09:00:00Z,7,1"]),
        "c": upload(3, ["5,e,2021-01-04T09:00:00Z,7,1", "6,f,2021-06-22T09:00:00Z,7,1"]),
    }
    landing = os.path.join(scratch, "landing")
    for name, rows in files.items():
        spark.createDataFrame(rows, uploads_stream.UPLOADS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
    departments = spark.createDataFrame([(7, "Seven"), (8, "Eight")], DEPARTMENTS)
    got = uploads_stream.stream_hires_by_week_with_watermark(
        spark, os.path.join(landing, "*"), departments, os.path.join(scratch, "w"), files_per_trigger=1
    ).collect()
    weeks = {(r.week_start.date(), r.department_id): r.hires for r in got}
    # Weeks start on Monday.  The January hire, in the third file, is more than
    # 30 days behind the latest hire of the first file, so it is dropped.
    assert weeks == {
        (dt.date(2021, 5, 31), 7): 2,
        (dt.date(2021, 6, 14), 8): 1,
        (dt.date(2021, 6, 21), 7): 2,
    }


def test_csv_folder_stream_loads_whole_files_once(spark, scratch):
    from hireflow.streaming.csv_folder import stream_csv_files_to_table

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up job files: a good one, a CRLF one, one with a bad line, and a text file.
    files = {
        "a.csv": '1,Analyst\n2,"x,y"\n',
        "b.CSV": "3,Clerk\r\n4,\r\n",
        "c.csv": "5,ok\nbad,line\n",
        "d.txt": "6,ignored\n",
    }
    for name, text in files.items():
        with open(os.path.join(landing, name), "w", newline="") as f:
            f.write(text)
    work = os.path.join(scratch, "work")
    rows, seen = stream_csv_files_to_table(spark, landing, "jobs", work, files_per_trigger=1)
    expect = bag([(1, "Analyst"), (2, "x,y"), (3, "Clerk"), (4, None)])
    assert bag(rows.collect()) == expect
    status = {os.path.basename(r.file_name): (r.lines, r.bad_lines, r.loaded) for r in seen.collect()}
    assert status == {"a.csv": (2, 0, True), "b.CSV": (2, 0, True), "c.csv": (2, 1, False)}
    again, _ = stream_csv_files_to_table(spark, landing, "jobs", work, files_per_trigger=1)
    assert bag(again.collect()) == expect


def test_csv_folder_stream_takes_many_small_files_at_once(spark, scratch):
    from hireflow.streaming.csv_folder import stream_csv_files_to_table

    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    os.makedirs(landing)
    for k in range(150):
        with open(os.path.join(landing, f"{k}.csv"), "w") as f:
            f.write(f"{k},Analyst\n")
    rows, _ = stream_csv_files_to_table(spark, landing, "jobs", work)
    assert bag(rows.collect()) == bag((k, "Analyst") for k in range(150))
    assert [n for n in os.listdir(os.path.join(work, "tables", "jobs")) if n.startswith("batch=")] == ["batch=0"]
