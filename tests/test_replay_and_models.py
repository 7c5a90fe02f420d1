"""Request-log replay against a step-by-step simulation, and the modelling jobs."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from hireflow.functions.names import UNSAFE_NAME_PARTS
from hireflow.plans import replay
from hireflow.sources.tables import hiring_tables, read_table

KNOWN = {"hired_employees", "departments", "jobs"}


def _safe(name):
    return bool(name) and not any(p in name for p in UNSAFE_NAME_PARTS)


def simulate(requests, appended, base):
    """Apply calls one at a time, in request order, to in-memory bags."""
    tables = {t: Counter(rows) for t, rows in base.items()}
    backups = {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        if r.route == "append" and r.table_arg in KNOWN:
            tables[r.table_arg] += appended.get(r.request_id, Counter())
        elif r.route == "backup" and r.table_arg in KNOWN and _safe(r.name_file):
            backups[r.name_file] = Counter(tables[r.table_arg])
        elif r.route == "restore" and r.table_arg in KNOWN and _safe(r.name_file) and r.name_file in backups:
            tables[r.table_arg] = Counter(backups[r.name_file])
    return tables


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_replay_matches_simulation(spark, request, which):
    d = request.getfixturevalue(which)
    t = hiring_tables(spark, d)
    reqs = read_table(spark, d, "requests")
    ups = read_table(spark, d, "uploads")
    got = defaultdict(Counter)
    for r in replay.replay_requests(reqs, ups, t.hires, t.departments, t.jobs).collect():
        got[r.table_name][tuple(r)[1:]] += 1
    appended = defaultdict(Counter)
    for r in replay.appended_rows(reqs, ups).collect():
        appended[r.seq.request_id][tuple(r[c] for c in replay.UNIFIED)] += 1
    base = {
        name: [tuple(r[c] for c in replay.UNIFIED) for r in replay._unified(df).collect()]
        for name, df in (("hired_employees", t.hires), ("departments", t.departments), ("jobs", t.jobs))
    }
    expect = simulate(reqs.collect(), appended, base)
    for name in KNOWN:
        assert got[name] == +expect[name], name
