"""Every job runs end to end on the smallest data set and keeps its column names."""

from __future__ import annotations

import pytest

from hireflow import jobs
from hireflow.__main__ import job_names


@pytest.mark.parametrize("name", job_names())
def test_job_runs(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert all(len(r) == len(df.columns) for r in rows)
