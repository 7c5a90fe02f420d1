"""Stored backups and lost uploads against a replay that applies one call after the other."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hireflow.functions.names import UNSAFE_NAME_PARTS
from hireflow.plans import backup_history
from hireflow.plans.replay import append_calls
from hireflow.sources.tables import hiring_tables, read_table
from hireflow.streaming.uploads_stream import UPLOADS_SCHEMA

TABLES = ("hired_employees", "departments", "jobs")
REQUESTS = "request_id long, requested_at timestamp_ntz, route string, table_arg string, name_file string, upload_id long"


def plain_replay(requests, added, start):
    """Each table is a set of the append calls whose rows it holds, and of its starting rows."""
    tables = {t: {t: n} for t, n in start.items()}
    backups, writes, removed_by = {}, {}, {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        safe = r.table_arg in TABLES and r.name_file and not any(p in r.name_file for p in UNSAFE_NAME_PARTS)
        if r.route == "append" and r.request_id in added:
            tables[r.table_arg] = tables[r.table_arg] | {r.request_id: added[r.request_id]}
        elif r.route == "backup" and safe:
            writes[r.name_file] = writes.get(r.name_file, 0) + 1
            backups[r.name_file] = (r, tables[r.table_arg])
        elif r.route == "restore" and safe and r.name_file in backups:
            new = backups[r.name_file][1]
            for gone in tables[r.table_arg].keys() - new.keys():
                removed_by[r.table_arg, gone] = r.request_id
            tables[r.table_arg] = new
    stored = {(n, r.table_arg, r.request_id, r.requested_at, writes[n], sum(held.values())) for n, (r, held) in backups.items()}
    calls = {r.request_id: r for r in requests}
    lost = {(i, calls[i].upload_id, calls[i].table_arg, n, removed_by[calls[i].table_arg, i]) for i, n in added.items() if i not in tables[calls[i].table_arg]}
    return stored, lost


def compare(requests, uploads, tables):
    added = {r.seq.request_id: r.rows for r in append_calls(requests, uploads).collect()}
    stored, lost = plain_replay(requests.collect(), added, {t: df.count() for t, df in tables.items()})
    got = backup_history.stored_backups(requests, uploads, tables).collect()
    assert len(got) == len(stored) and {tuple(r) for r in got} == stored
    got = backup_history.uploads_lost_to_restores(requests, uploads).collect()
    assert len(got) == len(lost) and {tuple(r) for r in got} == lost
    return len(stored), len(lost)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_of_the_given_log(spark, request, which):
    d = request.getfixturevalue(which)
    t = hiring_tables(spark, d)
    tables = {"hired_employees": t.hires, "departments": t.departments, "jobs": t.jobs}
    assert compare(read_table(spark, d, "requests"), read_table(spark, d, "uploads"), tables)[0] > 0


@pytest.mark.parametrize("seed", [1, 2])
def test_history_of_made_up_logs(spark, seed):
    """Few names and many restores, so that backups are written again, cross tables and bring rows back."""
    rng, start = random.Random(seed), dt.datetime(2021, 1, 1)
    uploads = [(u, "a.csv", "jobs", start, n, "1,x" if u % 5 else "x,x") for u in range(9) for n in range(u % 4 + 1)]
    calls = []
    for i in range(90):
        route = rng.choice(["append", "append", "backup", "restore", "report_by_quarter"])
        table = rng.choice(["jobs", "jobs", "departments", "hired_employees", "Jobs", None])
        when = start + dt.timedelta(hours=5 * i + rng.randrange(9))
        calls.append((i - 20, when, route, table, rng.choice(["a", "b", "c", "d", "../x", None]), rng.randrange(9)))
    tables = {t: spark.range(n) for n, t in enumerate(TABLES, 3)}
    stored, lost = compare(spark.createDataFrame(calls, REQUESTS), spark.createDataFrame(uploads, UPLOADS_SCHEMA), tables)
    assert stored and lost


def test_rows_that_a_later_restore_brings_back_are_not_lost(spark):
    day = dt.datetime(2021, 1, 1)
    uploads = [(u, "a.csv", "jobs", day, 1, "1,x") for u in (1, 2)]
    calls = [("backup", "empty", None), ("append", None, 1), ("backup", "one", None), ("append", None, 2),
             ("restore", "empty", None), ("restore", "one", None)]
    rows = [(i, day, route, "jobs", name, upload) for i, (route, name, upload) in enumerate(calls)]
    requests, uploads = spark.createDataFrame(rows, REQUESTS), spark.createDataFrame(uploads, UPLOADS_SCHEMA)
    assert [tuple(r) for r in backup_history.uploads_lost_to_restores(requests, uploads).collect()] == [(3, 2, "jobs", 1, 4)]
