"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from hireflow.__main__ import job_names, main
from hireflow.schemas import JOBS
from hireflow.sources.catalog_tables import CatalogTables
from hireflow.sources.table_store import TableStore
from tests.helpers import bag


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "hires_by_quarter" in names and "working_store" not in names
    assert names == job_names()


def test_writes_a_job_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "report")
    assert main(["departments_above_mean", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_year_setting_changes_the_report(spark, small_dir):
    from hireflow import jobs

    try:
        spark.conf.set(jobs.YEAR_SETTING, "1990")
        assert jobs.hires_by_quarter(spark, small_dir).count() == 0
    finally:
        spark.conf.unset(jobs.YEAR_SETTING)
    assert jobs.hires_by_quarter(spark, small_dir).count() > 0


def test_commands_on_catalog_tables(spark, scratch):
    """Append, backup and restore a table by its catalog name; the rows are made up."""
    spark.sql("CREATE DATABASE cli_tables LOCATION '%s'" % os.path.join(scratch, "db"))
    tables = CatalogTables(spark, "cli_tables")
    tables.create("jobs", spark.createDataFrame([(1, "Clerk"), (1, "Clerk"), (None, None)], JOBS))
    for name, line in (("new.csv", '2,"Cook, senior"\n'), ("bad/bad.csv", '3,Cook\n"",Cook\n')):
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w") as f:
            f.write(line)
    where = ["--database", "cli_tables", "--backups", os.path.join(scratch, "backups")]
    old, new = bag([(1, "Clerk"), (1, "Clerk"), (None, None)]), bag([(2, "Cook, senior")])

    assert main(["backup", "jobs", "first", *where]) == 0
    assert main(["append", "jobs", os.path.join(scratch, "new.csv"), *where]) == 0
    assert bag(tables.read("jobs").collect()) == old + new
    assert main(["backup", "jobs", "second", *where]) == 0
    for failing in (
        ["append", "jobs", os.path.join(scratch, "bad")],
        ["append", "absent", os.path.join(scratch, "new.csv")],
        ["backup", "jobs", "third", "--strict"],
        ["backup", "jobs", "../up"],
        ["restore", "jobs", "never_made"],
    ):
        with pytest.raises(Exception):
            main([*failing, *where])
        assert bag(tables.read("jobs").collect()) == old + new
    assert main(["restore", "jobs", "first", *where]) == 0
    assert main(["restore", "jobs_copy", "second", *where]) == 0
    assert bag(tables.read("jobs").collect()) == old
    assert bag(tables.read("jobs_copy").collect()) == old + new


def test_commands_on_a_folder_of_tables(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "tables"))
    store.create("jobs", spark.createDataFrame([(1, "Clerk")], JOBS))
    where = ["--tables", store.root, "--backups", os.path.join(scratch, "backups")]
    assert main(["backup", "jobs", "one", "--strict", *where]) == 0
    assert main(["restore", "again", "one", *where]) == 0
    assert [tuple(r) for r in store.read("again").collect()] == [(1, "Clerk")]
    with pytest.raises(SystemExit):
        main(["backup", "jobs", "two", "--tables", store.root])
