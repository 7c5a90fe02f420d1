"""Property tests: CSV lines round-trip through the parser, backups round-trip through Avro."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from hireflow.plans import backup
from hireflow.plans import uploads as up
from hireflow.schemas import HIRED_EMPLOYEES
from hireflow.sources.table_store import TableStore
from hireflow.streaming.uploads_stream import UPLOADS_SCHEMA

# Field text without line breaks; may hold commas, quotes and non-ASCII letters.
FIELD = st.one_of(st.none(), st.text(st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=12))


def encode(value: str | None) -> str:
    """One CSV field: NULL as nothing, the empty string and special text quoted."""
    if value is None:
        return ""
    if value == "" or any(c in value for c in ',"'):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)), FIELD), min_size=1, max_size=20))
def test_dimension_lines_round_trip(spark, rows):
    lines = [f"{'' if i is None else i},{encode(label)}" for i, label in rows]
    df = spark.createDataFrame(
        [(1, "a.csv", "jobs", dt.datetime(2021, 1, 1), n + 1, line) for n, line in enumerate(lines)], UPLOADS_SCHEMA
    )
    got = sorted(up.dimension_fields(up.parse_lines(df)).select("line_no", "valid", "id", "label").collect())
    assert all(r.valid for r in got)
    assert [(r.id, r.label) for r in got] == rows


BIG = st.integers(-(2**63), 2**63 - 1)
HIRE = st.tuples(st.one_of(st.none(), BIG), FIELD, FIELD, st.one_of(st.none(), BIG), st.one_of(st.none(), BIG))


@settings(max_examples=5, deadline=None)
@given(st.lists(HIRE, max_size=15))
def test_backup_restore_round_trip(spark, rows):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, os.path.join(root, "t"))
    store.create("hired_employees", spark.createDataFrame(rows, HIRED_EMPLOYEES))
    backup.backup_table(store, "hired_employees", os.path.join(root, "b"), "p")
    store.append("hired_employees", spark.createDataFrame([(1, "x", None, None, None)], HIRED_EMPLOYEES))
    restored = backup.restore_table(store, "hired_employees", os.path.join(root, "b"), "p")
    assert Counter(tuple(r) for r in restored.collect()) == Counter(rows)
