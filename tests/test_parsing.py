"""Hire times, CSV lines and file admission on small rows built here (all made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hireflow.functions.files import admitted_file, admitted_file_name
from hireflow.functions.hire_time import hire_instant
from hireflow.functions.names import check_backup_name, normalised_name
from hireflow.plans import uploads as up
from hireflow.streaming.uploads_stream import UPLOADS_SCHEMA

import pytest


def test_hire_instant_cases(spark):
    cases = [
        ("2021-03-31T22:30:00-05:00", dt.datetime(2021, 4, 1, 3, 30)),
        ("2021-01-01T02:00:00+05:30", dt.datetime(2020, 12, 31, 20, 30)),
        ("2021-12-31T23:59:59Z", dt.datetime(2021, 12, 31, 23, 59, 59)),
        ("2021-02-30T09:00:00Z", None),
        ("2021-01-01T24:00:00Z", None),
        ("2021-01-01T09:00:60Z", None),
        ("12/03/2021", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2021-01-01 09:00:00Z", None),
        ("2021-01-01T09:00:00", None),
        (" 2021-01-01T09:00:00Z", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.t for r in df.select(hire_instant("s").alias("t")).collect()]
    assert got == [e for _, e in cases]


def test_hire_instant_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2021-03-14T02:30:00Z",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(hire_instant("s").alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2021, 3, 14, 2, 30)


def _uploads(spark, lines, target="jobs", name="a.csv", upload_id=1):
    rows = [(upload_id, name, target, dt.datetime(2021, 1, 1), i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, UPLOADS_SCHEMA)


def test_csv_quoting_and_empty_fields(spark):
    df = _uploads(spark, ['4,"x,y"', '5,"q""r"', "1,", '2,""', "7,last\r"])
    got = {r.id: r.label for r in up.dimension_fields(up.parse_lines(df)).collect()}
    assert got == {4: "x,y", 5: 'q"r', 1: None, 2: "", 7: "last"}


@pytest.mark.parametrize("line", ["x,b", "2", "2,b,c", "id,job", '"open,b', "99999999999999999999,b", "1a,b", '"",Sales'])
def test_bad_dimension_lines(spark, line):
    r = up.parse_lines(_uploads(spark, [line])).first()
    assert not r.valid and r.reason is not None


def test_quoted_empty_id_blocks_its_upload(spark):
    """A quoted empty field is an empty text, which is no integer; an unquoted one is NULL."""
    bad = _uploads(spark, ["1,Clerk", '"",Sales'], target="departments")
    good = _uploads(spark, ["1,Clerk", ',""'], target="departments", upload_id=2)
    loads = {r.upload_id: r.loads for r in up.upload_batch_summary(bad.unionByName(good)).collect()}
    assert loads == {1: False, 2: True}
    assert [(r.id, r.label) for r in up.dimension_rows_to_append(good).orderBy("line_no").collect()] == [(1, "Clerk"), (None, "")]


def test_hire_line_fields(spark):
    df = _uploads(spark, ['9,"Doe, J",2021-05-05T12:00:00Z,3,', "10,,,,7"], target="hired_employees")
    rows = sorted(up.hire_fields(up.parse_lines(df)).collect(), key=lambda r: r.line_no)
    assert [(r.id, r.name, r.datetime, r.department_id, r.job_id) for r in rows] == [
        (9, "Doe, J", "2021-05-05T12:00:00Z", 3, None),
        (10, None, None, None, 7),
    ]


def test_long_quoted_field_parses(spark):
    long_name = "n" * 50_000 + ' ""q"" ' + "m" * 50_000
    df = _uploads(spark, [f'1,"{long_name}",2021-01-01T00:00:00Z,1,1'], target="hired_employees")
    r = up.hire_fields(up.parse_lines(df)).first()
    assert r.valid and r.name == long_name.replace('""', '"')


def test_one_bad_line_blocks_the_upload(spark):
    df = _uploads(spark, ["1,a", "x,b"]).unionByName(_uploads(spark, ["3,c"], upload_id=2))
    status = {r.upload_id: (r.lines, r.bad_lines, r.loads) for r in up.upload_batch_summary(df).collect()}
    assert status == {1: (2, 1, False), 2: (1, 0, True)}
    rows = up.dimension_rows_to_append(df).collect()
    assert [(r.upload_id, r.id, r.label) for r in rows] == [(2, 3, "c")]


@pytest.mark.parametrize(
    "name,ok",
    [("a.csv", True), ("b.CSV", True), ("e.Csv", True), ("c.txt", False), ("csv", False), ("d.csv.gz", False), ("", False)],
)
def test_admitted_file_names(spark, name, ok):
    assert admitted_file_name(name) is ok
    df = spark.createDataFrame([(name,)], "f string")
    assert df.select(admitted_file("f").alias("a")).first().a is ok


def test_normalised_name(spark):
    df = spark.createDataFrame([("  ANA \t  María  ",), ("   ",), (None,)], "n string")
    assert [r.x for r in df.select(normalised_name("n").alias("x")).collect()] == ["ana maría", None, None]


@pytest.mark.parametrize("name", ["", None, "../x", "a/b", "a\\b", "x..y"])
def test_unsafe_backup_names_are_refused(name):
    with pytest.raises(ValueError):
        check_backup_name(name)


def test_header_line_is_data_and_bad(spark):
    df = _uploads(spark, ["id,name,datetime,department_id,job_id"], target="hired_employees")
    r = up.parse_lines(df).first()
    assert r.reason == "bad_integer"


def test_fields_array_survives_unicode(spark):
    df = _uploads(spark, ["1,Atención y Logística"])
    assert up.dimension_fields(up.parse_lines(df)).select(F.col("label")).first()[0] == "Atención y Logística"


@pytest.mark.parametrize(
    "line,expect",
    [(",", [None, None]), (",x", [None, "x"]), ('"",', ["", None]), (",,", [None, None, None]), ("", [None])],
)
def test_leading_empty_fields_are_kept(spark, line, expect):
    from hireflow.functions.csv_line import parsed_fields

    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(parsed_fields(F.col("line")).alias("f")).first().f == expect


def test_merge_dimension_uploads_is_idempotent(spark):
    from hireflow.schemas import DEPARTMENTS

    # Made-up departments and two department uploads; the later one renames id 2.
    departments = spark.createDataFrame([(1, "Sales"), (2, "Legal"), (2, "Legal"), (None, "Nobody")], DEPARTMENTS)
    uploads = _uploads(spark, ["2,Law", "9,New"], target="departments", upload_id=1).unionByName(
        _uploads(spark, ["2,Legal Affairs"], target="departments", upload_id=2)
    )
    once = up.merge_dimension_uploads(departments, uploads)
    twice = up.merge_dimension_uploads(once, uploads)
    expect = sorted([(1, "Sales"), (2, "Legal Affairs"), (9, "New"), (None, "Nobody")], key=str)
    assert sorted([tuple(r) for r in once.collect()], key=str) == expect
    assert sorted([tuple(r) for r in twice.collect()], key=str) == expect
