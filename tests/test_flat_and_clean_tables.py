"""The flat hires table, the report's accounts and the clean rebuild on hand-written rows (all made up)."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from hireflow import jobs as entry
from hireflow.plans import reports
from hireflow.plans.clean_tables import rebuild_clean_tables
from hireflow.plans.flat_hires import flat_hires
from hireflow.schemas import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from hireflow.sources.table_store import TableStore, publish_tables
from hireflow.sources.tables import hiring_tables
from hireflow.streaming.uploads_stream import UPLOADS_SCHEMA
from tests.helpers import bag

HIRES = [
    (1, "early", "2021-01-05T00:00:00Z", 1, 1),
    (2, "on arrival", "2021-02-10T12:00:00Z", 1, 1),
    (3, "second before", "2021-02-10T11:59:59Z", 1, 1),
    (4, "much later", "2029-01-01T00:00:00Z", 1, 9),
    (5, "no time", "soon", 1, 3),
    (6, "no ids", "2021-03-01T00:00:00Z", None, None),
    (7, "offset", "2021-01-01T00:30:00+01:00", 2, 1),
    (7, "offset", "2021-01-01T00:30:00+01:00", 2, 1),
    (8, "new id", "2021-06-01T00:00:00Z", 5, 1),
]


def upload(upload_id, table, when, lines, name="a.csv"):
    return [(upload_id, name, table, when, n, line) for n, line in enumerate(lines, 1)]


@pytest.fixture()
def tables(spark):
    uploads = [
        *upload(1, "departments", dt.datetime(2021, 2, 10, 12), ["1,Old", "1,New", "5,Five"]),
        *upload(2, "departments", dt.datetime(2021, 2, 10, 12), ["1,"]),
        *upload(3, "departments", dt.datetime(2021, 4, 1), ["1,Latest"]),
        *upload(4, "departments", dt.datetime(2021, 1, 1), ["1,Bad", "x,Bad"]),
        *upload(5, "departments", dt.datetime(2021, 1, 1), ["1,Refused"], "a.txt"),
        *upload(6, "hired_employees", dt.datetime(2021, 5, 1), ["1,early,2021-01-05T00:00:00Z,1,1", "9,new,2021-07-01T00:00:00Z,5,1"]),
    ]
    return (
        spark.createDataFrame(HIRES, HIRED_EMPLOYEES),
        spark.createDataFrame([(1, "B"), (1, "A"), (1, None), (2, None), (None, "none")], DEPARTMENTS),
        spark.createDataFrame([(1, "Clerk"), (3, "Cook")], JOBS),
        spark.createDataFrame(uploads, UPLOADS_SCHEMA),
    )


def test_names_in_force_at_hire_time(tables):
    got = flat_hires(*tables).collect()
    assert len(got) == len(HIRES)
    assert bag((r.name, r.hire_year, r.department, r.job) for r in got) == bag([
        ("early", 2021, "A", "Clerk"),
        ("on arrival", 2021, None, "Clerk"),  # the last of three lines that arrived then has no name
        ("second before", 2021, "A", "Clerk"),
        ("much later", 2029, "Latest", None),
        ("no time", None, "A", "Cook"),
        ("no ids", 2021, None, None),
        ("offset", 2020, None, "Clerk"),
        ("offset", 2020, None, "Clerk"),
        ("new id", 2021, "Five", "Clerk"),
    ])


def test_flat_hires_without_uploads(tables):
    hires, departments, jobs, uploads = tables
    got = flat_hires(hires, departments, jobs, uploads.limit(0)).collect()
    assert len(got) == len(HIRES) and {r.department for r in got if r.department_id == 1} == {"A"}


def test_one_hire_year_is_read_alone(spark, small_dir):
    year = entry.flat_hires_table(spark, small_dir).where("hire_year = 2021")
    assert year.count() > 0
    assert "PartitionFilters: [isnotnull(hire_year" in year._jdf.queryExecution().toString()


def test_accounts_of_the_report(tables):
    hires, departments, jobs, _ = tables
    got = {r.outcome: (r.hire_rows, r.report_hires) for r in reports.reconcile_report_with_hires(hires, departments, jobs).collect()}
    # Department 1 has three rows, so its hires count three times.
    assert got == {"no_time": (1, 0), "other_year": (3, 0), "no_department": (2, 0), "no_job": (0, 0), "repeated": (3, 9), "counted": (0, 0)}
    report = reports.hires_by_quarter(hires, departments, jobs).collect()
    assert sum(r[q] for r in report for q in reports.QUARTERS) == 9
    empty = reports.reconcile_report_with_hires(hires.limit(0), departments, jobs).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0)] * 6


def test_clean_rebuild_ignores_repeated_rows(spark, tables, scratch):
    hires, departments, jobs, uploads = tables
    once = rebuild_clean_tables(spark, f"{scratch}/once", hires, departments, jobs, uploads)
    twice = rebuild_clean_tables(spark, f"{scratch}/twice", *(df.union(df) for df in (hires, departments, jobs)), uploads)
    assert bag(once.read("departments").collect()) == bag([(1, "Latest"), (2, None), (5, "Five")])
    assert once.read("hired_employees").count() == len(set(HIRES)) + 1
    for name in ("hired_employees", "departments", "jobs"):
        assert bag(once.read(name).collect()) == bag(twice.read(name).collect())
    report = reports.hires_by_quarter(*hiring_tables(spark, once.root)).collect()
    assert [tuple(r) for r in report] == [("Five", "Clerk", 0, 1, 1, 0), ("Latest", "Clerk", 3, 0, 0, 0)]


def test_failed_publish_leaves_nothing(spark, tables, scratch):
    good = tables[2]
    with pytest.raises(Exception):
        publish_tables(spark, f"{scratch}/set", {"jobs": good, "bad": good.selectExpr("raise_error('made-up failure') AS x")})
    assert os.listdir(scratch) == []
    publish_tables(spark, f"{scratch}/set", {"jobs": good})
    with pytest.raises(FileExistsError):
        publish_tables(spark, f"{scratch}/set", {"jobs": good})
    assert TableStore(spark, f"{scratch}/set").read("jobs").count() == 2


def test_flat_table_is_written_in_tasks_of_bounded_size(spark, small_dir):
    from hireflow.jobs import flat_hires_table

    sizes = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    for size in sizes:
        spark.conf.set(size, "4k")
    try:
        files = flat_hires_table(spark, small_dir).inputFiles()
    finally:
        for size in sizes:
            spark.conf.unset(size)
    # All hires come from one file, so without a limit each year would be one file.
    assert max(Counter(f.rsplit("/", 2)[1] for f in files).values()) > 1
