"""Backups, restores, CSV appends and JSON export, including failure cases."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from hireflow.plans import backup
from hireflow.schemas import HIRED_EMPLOYEES, JOBS
from hireflow.sources.avro import read_avro_backup
from hireflow.sources.csv_files import append_csv
from hireflow.sources.json_export import json_object
from hireflow.sources.table_store import TableStore
from tests.helpers import bag

# Made-up fact rows with NULLs, a repeat and a value beyond 32 bits.
ROWS = [
    (1, "e01", "2021-01-01T00:00:00Z", 1, 1),
    (1, "e01", "2021-01-01T00:00:00Z", 1, 1),
    (5, "e05", "2021-12-31T23:59:59Z", 1, None),
    (8, None, "2021-10-01T00:00:00Z", 2, 1),
    (20, "e20", None, 3, 2),
]


@pytest.fixture()
def store(spark, scratch):
    s = TableStore(spark, os.path.join(scratch, "tables"))
    s.create("hired_employees", spark.createDataFrame(ROWS, HIRED_EMPLOYEES))
    return s


def test_round_trip_after_append(spark, store, scratch):
    root = os.path.join(scratch, "backups")
    backup.backup_table(store, "hired_employees", root, "b1")
    store.append("hired_employees", spark.createDataFrame([(99, "x", None, None, None)], HIRED_EMPLOYEES))
    restored = backup.restore_table(store, "hired_employees", root, "b1")
    assert bag(restored.collect()) == bag(ROWS)


def test_empty_table_round_trips(spark, scratch):
    s = TableStore(spark, os.path.join(scratch, "t"))
    s.create("jobs", spark.createDataFrame([], JOBS))
    root = os.path.join(scratch, "b")
    backup.backup_table(s, "jobs", root, "empty")
    out = backup.restore_table(s, "jobs", root, "empty")
    assert out.count() == 0 and out.columns == ["id", "job"]


def test_strict_backup_fails_and_keeps_older_backup(spark, store, scratch):
    root = os.path.join(scratch, "backups")
    good = TableStore(spark, os.path.join(scratch, "good"))
    good.create("hired_employees", spark.createDataFrame([ROWS[0]], HIRED_EMPLOYEES))
    backup.backup_table(good, "hired_employees", root, "same", strict=True)
    with pytest.raises(Exception):
        backup.backup_table(store, "hired_employees", root, "same", strict=True)
    assert read_avro_backup(spark, root, "same").count() == 1
    big = TableStore(spark, os.path.join(scratch, "big"))
    big.create("hired_employees", spark.createDataFrame([(2147483648, "a", "b", 1, 1)], HIRED_EMPLOYEES))
    with pytest.raises(Exception):
        backup.backup_table(big, "hired_employees", root, "same", strict=True)
    assert read_avro_backup(spark, root, "same").count() == 1


def test_failed_restore_leaves_table(spark, store, scratch):
    with pytest.raises(FileNotFoundError):
        backup.restore_table(store, "hired_employees", os.path.join(scratch, "none"), "missing")
    assert bag(store.read("hired_employees").collect()) == bag(ROWS)
    corrupt = os.path.join(scratch, "bad", "broken.avro")
    os.makedirs(corrupt)
    with open(os.path.join(corrupt, "part-0.avro"), "w") as f:
        f.write("not avro")  # deliberately corrupt backup file, made up for the test
    with pytest.raises(Exception):
        backup.restore_table(store, "hired_employees", os.path.join(scratch, "bad"), "broken")
    assert bag(store.read("hired_employees").collect()) == bag(ROWS)


def test_unsafe_name_refused_before_io(store, scratch):
    root = os.path.join(scratch, "never")
    with pytest.raises(ValueError):
        backup.backup_table(store, "hired_employees", root, "../x")
    assert not os.path.exists(root)


def test_restore_creates_missing_table(spark, store, scratch):
    root = os.path.join(scratch, "backups")
    backup.backup_table(store, "hired_employees", root, "b")
    out = backup.restore_table(store, "copy", root, "b")
    assert bag(out.collect()) == bag(ROWS)


def test_json_export_keeps_nulls(spark):
    df = spark.createDataFrame(ROWS[2:3], HIRED_EMPLOYEES)
    obj = json.loads(df.select(json_object(df).alias("j")).first().j)
    assert obj["job_id"] is None and "job_id" in obj


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_csv_append_by_extension_and_repeat(spark, scratch):
    s = TableStore(spark, os.path.join(scratch, "t"))
    s.create("jobs", spark.createDataFrame([], JOBS))
    landing = os.path.join(scratch, "landing")
    _write(landing, "a.csv", '1,Analyst\n2,"x,y"\n3,"q""r"\n4,\n5,""\n7,last')
    _write(landing, "b.CSV", "8,Clerk\n")
    _write(landing, "c.txt", "9,no\n")
    _write(landing, "d.csv.gz", "10,no\n")
    _write(landing, "csv", "11,no\n")
    append_csv(s, landing, "jobs")
    append_csv(s, landing, "jobs")
    got = bag(s.read("jobs").collect())
    expect = bag([(1, "Analyst"), (2, "x,y"), (3, 'q"r'), (4, None), (5, ""), (7, "last"), (8, "Clerk")] * 2)
    assert got == expect


@pytest.mark.parametrize("bad", ["x,b\n", "2\n", "2,b,c\n", "id,job\n", '"",Sales\n'])
def test_csv_append_bad_line_leaves_table(spark, scratch, bad):
    s = TableStore(spark, os.path.join(scratch, "t"))
    s.create("jobs", spark.createDataFrame([(1, "a")], JOBS))
    landing = os.path.join(scratch, "landing")
    _write(landing, "a.csv", "5,ok\n" + bad)
    with pytest.raises(Exception):
        append_csv(s, landing, "jobs")
    assert bag(s.read("jobs").collect()) == bag([(1, "a")])


def test_csv_append_without_input_fails(spark, scratch):
    s = TableStore(spark, os.path.join(scratch, "t"))
    s.create("jobs", spark.createDataFrame([], JOBS))
    landing = os.path.join(scratch, "landing")
    _write(landing, "c.txt", "9,no\n")
    with pytest.raises(Exception):
        append_csv(s, landing, "jobs")
    with pytest.raises(Exception):
        append_csv(s, os.path.join(scratch, "missing"), "jobs")


def test_backup_all_tables_counts(spark, small_dir, scratch):
    import datetime as dt

    s = TableStore(spark, small_dir)
    out = {r.table_name: r.rows for r in backup.backup_all_tables(s, os.path.join(scratch, "b"), dt.date(2024, 1, 2)).collect()}
    for t in ("hired_employees", "departments", "jobs"):
        assert out[t] == spark.read.parquet(f"{small_dir}/{t}.parquet").count()
    assert os.path.isdir(os.path.join(scratch, "b", "jobs_20240102.avro"))


def test_roundtrip_diff_reports_differences(spark, store, scratch):
    from hireflow.operators.multiset import multiset_diff

    live = store.read("hired_employees")
    other = live.limit(0).unionByName(live.where(F.col("id") != 1))
    rows = multiset_diff(live, other, "table", "backup").collect()
    assert [(r.id, r.side, r.copies) for r in rows] == [(1, "table", 2)]


def test_exported_report_objects_match_the_report(spark, odd_dir):
    from hireflow import jobs

    rows = jobs.export_report_json(spark, odd_dir).collect()
    report = {(r.department, r.job): r for r in jobs.hires_by_quarter(spark, odd_dir).collect()}
    assert len(rows) == len(report)
    for r in rows:
        obj = json.loads(r.json)
        assert set(obj) == {"department", "job", "Q1", "Q2", "Q3", "Q4"}
        want = report[(r.department, r.job)]
        assert (obj["department"], obj["job"]) == (r.department, r.job)
        assert [obj[q] for q in ("Q1", "Q2", "Q3", "Q4")] == [want.Q1, want.Q2, want.Q3, want.Q4]


def test_golden_table_round_trips(spark, scratch):
    from tests.test_golden import HIRE_ROWS

    s = TableStore(spark, os.path.join(scratch, "g"))
    s.create("hired_employees", spark.createDataFrame(HIRE_ROWS, HIRED_EMPLOYEES))
    root = os.path.join(scratch, "b")
    backup.backup_table(s, "hired_employees", root, "golden")
    s.append("hired_employees", spark.createDataFrame(HIRE_ROWS[:3], HIRED_EMPLOYEES))
    restored = backup.restore_table(s, "hired_employees", root, "golden")
    assert bag(restored.collect()) == bag(HIRE_ROWS)


def test_row_counts_shuffle_no_text_and_tell_nulls_from_empty_text(spark):
    from hireflow.plans.table_commands import row_counts

    rows = [(1, "a"), (1, "a"), (1, None), (1, None), (1, ""), (None, "a"), (None, None), (1, "A"), (1, "null")]
    counts = row_counts(spark.createDataFrame(rows, "id long, job string"), "jobs")
    assert [tuple(r) for r in counts.collect()] == [("jobs", 9, 7)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [id" not in plan and "sha2" in plan
