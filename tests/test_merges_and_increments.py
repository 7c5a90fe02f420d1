"""Merged dimensions, incremental backups and expected hires on hand-written rows (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from hireflow.plans.incremental_backup import IncrementalBackups
from hireflow.plans.late_hires import estimate_unreported_hires
from hireflow.plans.merged_dimensions import merge_duplicate_dimensions
from hireflow.schemas import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from hireflow.sources.table_store import TableStore
from hireflow.streaming.uploads_stream import UPLOADS_SCHEMA
from tests.helpers import bag


def test_ids_are_merged_through_other_names(spark, scratch):
    departments = [(4, "Sales"), (3, " sales "), (3, "Trade"), (9, "TRADE"), (5, None), (6, " "), (7, "Law"), (7, "Law"), (None, "Law")]
    hires = [(1, "a", "t", 9, 1), (1, "a", "t", 9, 1), (2, None, None, 4, 2), (3, "", "", 5, None), (4, "b", "", None, 77), (5, "c", "", 6, 1)]
    given = (spark.createDataFrame(hires, HIRED_EMPLOYEES), spark.createDataFrame(departments, DEPARTMENTS), spark.createDataFrame([(2, "Cook"), (1, "cook")], JOBS))
    store = merge_duplicate_dimensions(spark, f"{scratch}/once", *given)
    assert bag(store.read("hired_employees").collect()) == bag(
        [(1, "a", "t", 3, 1), (1, "a", "t", 3, 1), (2, None, None, 3, 1), (3, "", "", 5, None), (4, "b", "", None, 77), (5, "c", "", 6, 1)]
    )
    merged = {r["id"]: r["department"] for r in store.read("departments").collect()}
    assert merged == {3: " sales ", 5: None, 6: None, 7: "Law"} and store.read("departments").count() == 4
    names = ("hired_employees", "departments", "jobs")
    again = merge_duplicate_dimensions(spark, f"{scratch}/twice", *(store.read(n) for n in names))
    for n in names:
        assert bag(again.read(n).collect()) == bag(store.read(n).collect())


def test_increments_restore_the_whole_table(spark, scratch):
    rows = lambda *ids: spark.createDataFrame([(i, None, "x y", 1, None) for i in ids], HIRED_EMPLOYEES)
    TableStore(spark, f"{scratch}/given").create("hires", rows(1, 1, 2))
    store = TableStore(spark, f"{scratch}/own tables", base=f"{scratch}/given")
    backups = IncrementalBackups(store, "hires", f"{scratch}/backups")
    backups.backup("a")
    store.append("hires", rows(1, 3))
    store.append("hires", rows(4))
    backups.backup("b")
    backups.backup("nothing new")
    store.replace("hires", rows(8, 9))
    backups.backup("after a replace")
    store.append("hires", rows(9))
    backups.backup("c")
    sizes = {r[0]: (r[1], r[2]) for r in backups.sizes().collect()}
    assert sizes == {"a": (3, 3), "b": (3, 6), "nothing new": (0, 6), "after a replace": (2, 2), "c": (1, 3)}
    held = {"a": [1, 1, 2], "b": [1, 1, 1, 2, 3, 4], "nothing new": [1, 1, 1, 2, 3, 4], "after a replace": [8, 9], "c": [8, 9, 9]}
    for name, ids in held.items():
        assert sorted(r["id"] for r in backups.restore(name).collect()) == ids
    with pytest.raises(FileExistsError):
        backups.backup("b")
    with pytest.raises(FileNotFoundError):
        backups.restore("d")


def test_expected_hires_follow_earlier_delays(spark):
    def upload(i, when, times):
        return [(i, "a.csv", "hired_employees", when, n, f"{n},x,{t},1,1") for n, t in enumerate(times, 1)]

    q1, q2, q3 = "2021-02-01T00:00:00Z", "2021-05-01T00:00:00Z", "2021-08-01T00:00:00Z"
    uploads = [
        *upload(1, dt.datetime(2021, 3, 1), [q1] * 4 + ["", "2019-01-01T00:00:00Z"]),
        *upload(2, dt.datetime(2021, 6, 1), [q1] * 2 + [q2] * 6),
        *upload(3, dt.datetime(2021, 9, 1), [q1] * 3 + [q2] * 4 + [q3] * 8),
    ]
    got = estimate_unreported_hires(spark.createDataFrame(uploads, UPLOADS_SCHEMA)).collect()
    # From delay 0 to 1, 10 rows grew to 16; from 1 to 2, the first quarter's 6 grew to 9.
    assert sorted(map(tuple, got)) == [(2021, 1, 9, 9.0), (2021, 2, 10, 15.0), (2021, 3, 8, pytest.approx(19.2))]
    assert estimate_unreported_hires(spark.createDataFrame([], UPLOADS_SCHEMA)).count() == 0
