"""The two reports on a small hand-made star schema covering their edge cases.

All names and values are made up for the test.
"""

from __future__ import annotations

import pytest

from hireflow.plans import reports
from hireflow.schemas import DEPARTMENTS, HIRED_EMPLOYEES, JOBS

DEPARTMENT_ROWS = [
    (1, "Sales"), (2, "Legal"), (3, "Support"), (4, "Sales"), (5, "Training"), (6, "Accounting"), (7, "Services"),
]
JOB_ROWS = [(1, "Analyst"), (2, "VP Sales"), (3, "actuary")]
HIRE_ROWS = [
    (1, "e01", "2021-01-01T00:00:00Z", 1, 1),
    (2, "e02", "2021-01-01T00:00:00Z", 1, 1),
    (3, "e03", "2021-03-31T23:59:59Z", 1, 2),
    (4, "e04", "2021-04-01T00:00:00Z", 1, 3),
    (5, "e05", "2021-12-31T23:59:59Z", 1, None),
    (6, "e06", "2021-07-01T00:00:00Z", 2, 1),
    (7, "e07", "2021-09-30T23:59:59Z", 2, 1),
    (8, None, "2021-10-01T00:00:00Z", 2, 1),
    (9, "e09", "2021-05-05T12:00:00Z", 2, 99),
    (10, "e10", "2021-02-02T08:00:00Z", 3, 2),
    (11, "e11", "2021-06-30T23:59:59Z", 3, 2),
    (12, "e12", "2021-11-11T11:00:00Z", 3, 2),
    (13, "e13", "2021-08-08T08:00:00Z", 4, 1),
    (14, "e14", "2021-12-31T23:59:59Z", 5, 1),
    (15, "e15", "2021-05-20T10:00:00Z", 6, 3),
    (16, "e16", "2020-12-31T23:59:59Z", 3, 2),
    (17, "e17", "2022-01-01T00:00:00Z", 3, 2),
    (18, "e18", "2021-03-03T03:00:00Z", None, 1),
    (19, "e19", "2021-03-03T03:00:00Z", 99, 1),
    (20, "e20", None, 3, 2),
]

EXPECTED_BY_QUARTER = [
    ("Accounting", "actuary", 0, 1, 0, 0),
    ("Legal", "Analyst", 0, 0, 2, 1),
    ("Sales", "Analyst", 2, 0, 1, 0),
    ("Sales", "VP Sales", 1, 0, 0, 0),
    ("Sales", "actuary", 0, 1, 0, 0),
    ("Support", "VP Sales", 1, 1, 0, 1),
    ("Training", "Analyst", 0, 0, 0, 1),
]


@pytest.fixture(scope="module")
def star(spark):
    return (
        spark.createDataFrame(HIRE_ROWS, HIRED_EMPLOYEES),
        spark.createDataFrame(DEPARTMENT_ROWS, DEPARTMENTS),
        spark.createDataFrame(JOB_ROWS, JOBS),
    )


def test_hires_by_quarter_golden(star):
    got = [tuple(r) for r in reports.hires_by_quarter(*star, year=2021).collect()]
    assert got == EXPECTED_BY_QUARTER


def test_departments_above_mean_golden(star):
    hires, departments, _ = star
    got = [tuple(r) for r in reports.departments_above_mean(hires, departments, year=2021).collect()]
    assert got == [(1, "Sales", 5), (2, "Legal", 4)]


def test_empty_year(star):
    hires, departments, jobs = star
    assert reports.hires_by_quarter(hires, departments, jobs, year=1990).count() == 0
    assert reports.departments_above_mean(hires, departments, year=1990).count() == 0


def test_loading_jobs_twice_doubles_counts(star):
    hires, departments, jobs = star
    got = [tuple(r) for r in reports.hires_by_quarter(hires, departments, jobs.unionAll(jobs), year=2021).collect()]
    assert got == [(d, j, 2 * a, 2 * b, 2 * c, 2 * e) for d, j, a, b, c, e in EXPECTED_BY_QUARTER]


def test_quarters_sum_to_joined_rows(star):
    hires, departments, jobs = star
    rows = reports.hires_by_quarter(hires, departments, jobs, year=2021).collect()
    joined = reports.joined_hires(hires, departments, jobs, 2021).count()
    assert sum(r.Q1 + r.Q2 + r.Q3 + r.Q4 for r in rows) == joined


def test_all_names_null_gives_no_rows(spark, star):
    hires, departments, _ = star
    nameless = departments.selectExpr("id", "CAST(NULL AS STRING) AS department")
    assert reports.departments_above_mean(hires, nameless, year=2021).count() == 0
