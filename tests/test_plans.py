"""Physical plans: no Python evaluation in the reports, pruned and pushed-down scans."""

from __future__ import annotations

from hireflow.plans import reports
from hireflow.sources.tables import hiring_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, small_dir):
    t = hiring_tables(spark, small_dir)
    for df in (reports.hires_by_quarter(*t), reports.departments_above_mean(t.hires, t.departments)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "BroadcastHashJoin" in text


def test_fact_scan_reads_needed_columns_and_pushes_year_range(spark, small_dir):
    t = hiring_tables(spark, small_dir)
    text = plan_text(reports.departments_above_mean(t.hires, t.departments, 2021))
    assert "ReadSchema: struct<datetime:string,department_id:bigint>" in text or "struct<datetime:string,department_id:bigint>" in text
    assert "GreaterThanOrEqual(datetime,2020-12-31)" in text


def test_upload_lines_are_split_once_per_branch(spark, small_dir):
    from hireflow.plans import uploads as up
    from hireflow.sources.tables import read_table

    u = read_table(spark, small_dir, "uploads")
    t = hiring_tables(spark, small_dir)
    rows = up.hire_rows_to_append(u)
    delta = reports.quarter_counts(reports.joined_hires(rows, t.departments, t.jobs, 2021), ["department", "job"])
    # One split for the per-upload status, one for the lines themselves.
    assert plan_text(delta).count("regexp_extract_all") == 2


def test_hire_time_is_parsed_once(spark, small_dir):
    from hireflow.plans import quality

    t = hiring_tables(spark, small_dir)
    text = plan_text(quality.possible_duplicate_hires(t.hires))
    assert text.count("try_make_timestamp_ntz") == 1
