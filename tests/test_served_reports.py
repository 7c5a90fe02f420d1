"""Answers of logged report calls against a replay that applies one call after the other."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hireflow.functions.hire_time import with_hire_time
from hireflow.functions.names import UNSAFE_NAME_PARTS
from hireflow.plans.replay import appended_rows, restore_links, seq
from hireflow.plans.served_reports import _seen, _stays, reports_as_served
from hireflow.schemas import TABLE_SCHEMAS
from hireflow.sources.tables import hiring_tables, read_table
from hireflow.streaming.uploads_stream import UPLOADS_SCHEMA

TABLES = ("hired_employees", "departments", "jobs")
REQUESTS = "request_id long, requested_at timestamp_ntz, route string, table_arg string, name_file string, upload_id long"


def answer(tables, route):
    """(answered, rows, hires) of a report over tables of (layout, rows); a row is (id, label, hire or None)."""
    read = TABLES if route == "report_by_quarter" else TABLES[:2]
    if any(tables[t][0] != t for t in read):
        return False, None, None
    names = {t: {} for t in TABLES}
    for t in TABLES[1:]:
        for i, label, _ in tables[t][1]:
            if i is not None:
                names[t].setdefault(i, []).append(label)
    groups = Counter()
    for _, _, hire in tables["hired_employees"][1]:
        if hire:
            for d in names["departments"].get(hire[0], ()):
                if route == "report_by_quarter":
                    groups.update((d, j) for j in names["jobs"].get(hire[1], ()))
                else:
                    groups[hire[0], d] += 1
    if route == "report_above_mean":
        different = len({d for _, d in groups if d is not None})
        groups = {k: n for k, n in groups.items() if different and n > sum(groups.values()) / different}
    return True, len(groups), sum(groups.values())


def compare(requests, uploads, hires, departments, jobs):
    def rows(df, *more):
        timed = with_hire_time(df)
        return timed.select(*more, "id", "label", F.when(F.col("year") == 2021, F.struct("department_id", "job_id"))).collect()

    none = F.lit(None).cast("string")
    dims = [df.select("id", F.col(c).alias("label"), none.alias("datetime"), F.lit(None).cast("long").alias("department_id"),
                      F.lit(None).cast("long").alias("job_id")) for df, c in ((departments, "department"), (jobs, "job"))]
    start = [hires.withColumn("label", none), *dims]
    tables = {t: (t, [tuple(r) for r in rows(df)]) for t, df in zip(TABLES, start, strict=True)}
    added = {}
    for r in rows(appended_rows(requests, uploads), "seq"):
        added.setdefault(r.seq.request_id, []).append(tuple(r)[1:])
    backups, expected = {}, {}
    for r in sorted(requests.collect(), key=lambda r: (r.requested_at, r.request_id)):
        safe = r.table_arg in TABLES and r.name_file and not any(p in r.name_file for p in UNSAFE_NAME_PARTS)
        if r.route == "append" and r.request_id in added:
            layout, held = tables[r.table_arg]
            tables[r.table_arg] = layout, held + added[r.request_id]
        elif r.route == "backup" and safe:
            backups[r.name_file] = tables[r.table_arg]
        elif r.route == "restore" and safe and r.name_file in backups:
            tables[r.table_arg] = backups[r.name_file]
        elif r.route.startswith("report"):
            expected[r.request_id] = (r.route, *answer(tables, r.route))
    got = reports_as_served(requests, uploads, hires, departments, jobs).collect()
    assert len(got) == len(expected)
    assert {r.request_id: tuple(r)[1:] for r in got} == expected
    return expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_answers_of_the_given_log(spark, request, which):
    d = request.getfixturevalue(which)
    assert compare(read_table(spark, d, "requests"), read_table(spark, d, "uploads"), *hiring_tables(spark, d))


@pytest.mark.parametrize("seed", [1, 2])
def test_answers_of_made_up_logs(spark, seed):
    """Few backup names and many restores, so that tables change their columns and get them back."""
    rng, day = random.Random(seed), dt.datetime(2021, 1, 1)

    def line(upload):
        if upload < 6:
            return f"{rng.randrange(99)},x,202{rng.choice('0111')}-03-01T09:00:00Z,{rng.randrange(4)},{rng.randrange(4)}"
        return f"{rng.randrange(4)},{rng.choice('abc')}"

    uploads = [(u, "a.csv", "jobs", day, n, line(u)) for u in range(12) for n in range(u % 4 + 1)]
    calls = []
    for i in range(160):
        route = rng.choice(["append", "append", "backup", "restore", "report_by_quarter", "report_above_mean"])
        upload = rng.randrange(12)
        table = "hired_employees" if route == "append" and upload < 6 else rng.choice(TABLES)
        name = rng.choice([table[0], table[0], "any"])
        calls.append((i - 20, day + dt.timedelta(hours=5 * i + rng.randrange(9)), route, table, name, upload))
    hires = [(n, "x", "2021-05-01T09:00:00Z", n % 5, n % 3) for n in range(20)]
    names = [(0, "a"), (1, "b"), (1, "b"), (2, None), (3, "a"), (None, "c")]
    given = [spark.createDataFrame(r, TABLE_SCHEMAS[t]) for t, r in zip(TABLES, (hires, names, names), strict=True)]
    found = compare(spark.createDataFrame(calls, REQUESTS), spark.createDataFrame(uploads, UPLOADS_SCHEMA), *given)
    assert {answered for _, answered, _, _ in found.values()} == {True, False}


def test_restores_between_reports_do_not_repeat_rows(spark):
    """A table that is restored again and again holds its rows without a break."""
    day = dt.datetime(2021, 1, 1)
    log = [("append", None), ("backup", "a")] + [("restore", "a"), ("report_by_quarter", None)] * 8
    calls = [(i, day + dt.timedelta(hours=i), route, "jobs", name, 1) for i, (route, name) in enumerate(log)]
    requests = spark.createDataFrame(calls, REQUESTS)
    appends = requests.where("route = 'append'").select(F.col("table_arg").alias("table"), seq().alias("seq"))
    stays, _ = _stays(restore_links(requests), appends)
    numbered = requests.select(seq().alias("seq"), F.greatest(F.lit(0), F.floor((F.col("request_id") - 1) / 2)).alias("calls"))
    jobs = _seen(stays, numbered).where("holder = 'jobs'").select(F.col("seq").isNull(), "a").collect()
    assert sorted(map(tuple, jobs)) == [(False, 1), (True, 1)]
