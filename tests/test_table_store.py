"""The Parquet table store and the shared work folder."""

from __future__ import annotations

import os

import pytest

from hireflow.schemas import JOBS
from hireflow.session import new_work_dir, shared_root
from hireflow.sources.table_store import TableStore
from tests.helpers import bag


def test_replace_keeps_the_old_rows_aside(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"))
    store.create("jobs", spark.createDataFrame([(1, "a")], JOBS))
    store.replace("jobs", spark.createDataFrame([(2, "b")], JOBS))
    assert bag(store.read("jobs").collect()) == bag([(2, "b")])
    kept = os.listdir(os.path.join(scratch, "t", "_replaced"))
    assert len(kept) == 1
    assert bag(spark.read.parquet(os.path.join(scratch, "t", "_replaced", kept[0])).collect()) == bag([(1, "a")])


def test_failed_replace_leaves_the_table(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"))
    store.create("jobs", spark.createDataFrame([(1, "a")], JOBS))
    failing = spark.createDataFrame([(1, "a")], JOBS).selectExpr("id", "raise_error('made-up failure') AS job")
    with pytest.raises(Exception):
        store.replace("jobs", failing)
    assert bag(store.read("jobs").collect()) == bag([(1, "a")])


def test_append_needs_an_existing_table(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"))
    with pytest.raises(FileNotFoundError):
        store.append("jobs", spark.createDataFrame([(1, "a")], JOBS))


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_append_on_a_base_writes_new_rows_only(spark, scratch):
    given = TableStore(spark, os.path.join(scratch, "given"))
    given.create("jobs", spark.createDataFrame([(1, "a"), (1, "a")], JOBS))
    before = sorted(os.listdir(given.path("jobs")))
    store = TableStore(spark, os.path.join(scratch, "own"), base=given.root)
    assert store.exists("jobs") and not store.exists("departments")
    with pytest.raises(FileExistsError):
        store.create("jobs", given.read("jobs"))
    failing = spark.createDataFrame([(1, "a")], JOBS).selectExpr("id", "raise_error('made-up failure') AS job")
    with pytest.raises(Exception):
        store.append("jobs", failing)
    assert store.read("jobs").count() == 2
    store.append("jobs", spark.createDataFrame([(2, None)], JOBS))
    assert bag(store.read("jobs").collect()) == bag([(1, "a"), (1, "a"), (2, None)])
    added = spark.read.parquet(os.path.join(scratch, "own", "_added", "jobs.parquet"))
    assert bag(added.collect()) == bag([(2, None)])
    assert sorted(os.listdir(given.path("jobs"))) == before


def test_replace_frees_a_table_from_its_base(spark, scratch):
    given = TableStore(spark, os.path.join(scratch, "given"))
    given.create("jobs", spark.createDataFrame([(1, "a")], JOBS))
    store = TableStore(spark, os.path.join(scratch, "own"), base=given.root)
    store.append("jobs", spark.createDataFrame([(2, "b")], JOBS))
    for k in (3, 4):
        store.replace("jobs", spark.createDataFrame([(k, "c")], JOBS))
        store.append("jobs", spark.createDataFrame([(k, "d")], JOBS))
        assert bag(store.read("jobs").collect()) == bag([(k, "c"), (k, "d")])
    # As after a stop between the two renames of a replace: the old rows must not come back.
    os.rename(store.path("jobs"), os.path.join(scratch, "aside"))
    assert not store.exists("jobs")
    assert bag(given.read("jobs").collect()) == bag([(1, "a")])
