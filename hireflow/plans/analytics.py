"""Hiring analytics over time: monthly, yearly, rolling, cumulative and ranked views.

Every plan first aggregates the fact rows to a small grain (a department and
a day, month or year) with map-side partial counts; windows and self-joins
then run over that grain, which is bounded by the number of departments
times the number of calendar periods, never by the fact table.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.functions.hire_time import with_hire_time
from hireflow.plans.reports import department_totals, joined_hires, timed_hires


def days_in_year(year: int) -> int:
    """Number of calendar days in ``year`` (365 or 366)."""
    return (_dt.date(year + 1, 1, 1) - _dt.date(year, 1, 1)).days


def position(q: float, days: int) -> int:
    """1-based position ceil(q * days) in a year's sorted daily counts."""
    return max(1, math.ceil(round(q * days, 9)))


def hires_by_month(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Joined hires per year, calendar month and department name."""
    j = joined_hires(hires, departments)
    return j.groupBy("year", F.month("hire_ts").alias("month"), "department").agg(
        F.count("*").alias("hires")
    )


def job_hires_by_year(hires: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires per job title and year; departments are not joined."""
    j = joined_hires(hires, None, jobs)
    return j.groupBy("year", "job").agg(F.count("*").alias("hires"))


def department_hiring_rank(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Dense rank of departments by hires within each year (ties share a rank)."""
    totals = department_totals(hires, departments)
    w = Window.partitionBy("year").orderBy(F.desc("hires"))
    return totals.select(
        "year", "department_id", "department", "hires", F.dense_rank().over(w).cast("int").alias("rank")
    )


def pair_counts(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int) -> DataFrame:
    """Joined hires in ``year`` per (department, job) name pair."""
    j = joined_hires(hires, departments, jobs, year)
    return j.groupBy("department", "job").agg(F.count("*").alias("hires"))


def top_jobs_per_department(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021, k: int = 3
) -> DataFrame:
    """The ``k`` job titles with most hires in each department name in ``year``."""
    pairs = pair_counts(hires, departments, jobs, year)
    w = Window.partitionBy("department").orderBy(F.desc("hires"), F.asc_nulls_first("job"))
    return (
        pairs.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("department", "rank", "job", "hires")
    )


def department_job_concentration(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """Per department: hires, job pairs, largest job share and Herfindahl index."""
    pairs = pair_counts(hires, departments, jobs, year)
    agg = pairs.groupBy("department").agg(
        F.sum("hires").alias("hires"),
        F.count("*").alias("jobs"),
        F.max("hires").alias("top"),
        F.sum(F.col("hires").cast("double") * F.col("hires")).alias("sq"),
    )
    return agg.select(
        "department",
        "hires",
        "jobs",
        (F.col("top") / F.col("hires")).alias("top_share"),
        (F.col("sq") / (F.col("hires").cast("double") * F.col("hires"))).alias("hhi"),
    )


def distinct_jobs_per_department_year(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct job names per (year, department); a NULL job name counts as one value."""
    j = joined_hires(hires, departments, jobs)
    return j.groupBy("year", "department").agg(
        (F.count_distinct("job") + F.max(F.col("job").isNull().cast("int"))).alias("jobs"),
        F.count("*").alias("hires"),
    )


def department_id_year_hires(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Joined hires per department id and year, across all of the id's names."""
    j = joined_hires(hires, departments)
    return j.groupBy("department_id", "year").agg(F.count("*").alias("hires"))


def department_hires_yoy_growth(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Year-over-year change in hires per department id."""
    cur = department_id_year_hires(hires, departments)
    prev = cur.select(
        "department_id", (F.col("year") + 1).alias("year"), F.col("hires").alias("prev_hires")
    )
    out = cur.join(prev, ["department_id", "year"], "left").withColumn(
        "prev_hires", F.coalesce("prev_hires", F.lit(0)).cast("long")
    )
    return out.select(
        "department_id",
        "year",
        "hires",
        "prev_hires",
        F.when(
            F.col("prev_hires") != 0,
            (F.col("hires") - F.col("prev_hires")) / F.col("prev_hires").cast("double"),
        ).alias("growth"),
    )


def department_hire_share(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Each department name's share of the year's joined hires."""
    j = joined_hires(hires, departments)
    per = j.groupBy("year", "department").agg(F.count("*").alias("hires"))
    total = per.groupBy("year").agg(F.sum("hires").alias("__total"))
    # One row per calendar year: a bounded side.
    return per.join(F.broadcast(total), "year").select(
        "year", "department", "hires", (F.col("hires") / F.col("__total").cast("double")).alias("share")
    )


def department_quarter_over_quarter(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Quarter-over-quarter change in hires per department name (NULL name is a group)."""
    j = joined_hires(hires, departments)
    cur = j.groupBy("department", "year", "quarter").agg(F.count("*").alias("hires"))
    nxt_year = F.when(F.col("quarter") == 4, F.col("year") + 1).otherwise(F.col("year"))
    nxt_q = F.when(F.col("quarter") == 4, F.lit(1)).otherwise(F.col("quarter") + 1)
    prev = cur.select(
        F.col("department").alias("p_department"),
        nxt_year.alias("p_year"),
        nxt_q.alias("p_quarter"),
        F.col("hires").alias("prev_hires"),
    )
    cond = (
        cur["department"].eqNullSafe(prev["p_department"])
        & (cur["year"] == prev["p_year"])
        & (cur["quarter"] == prev["p_quarter"])
    )
    out = cur.join(prev, cond, "left").withColumn("prev_hires", F.coalesce("prev_hires", F.lit(0)).cast("long"))
    return out.select(
        "department",
        "year",
        F.col("quarter").cast("int").alias("quarter"),
        "hires",
        "prev_hires",
        (F.col("hires") - F.col("prev_hires")).alias("change"),
    )


def cumulative_hires_by_department(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Monthly hires per department id with a running total."""
    j = joined_hires(hires, departments)
    per = j.groupBy("department_id", "year", F.month("hire_ts").alias("month")).agg(
        F.count("*").alias("hires")
    )
    w = (
        Window.partitionBy("department_id")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per.withColumn("cumulative", F.sum("hires").over(w))


def rolling_30_day_hires(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires per department id on each date, and over the 30 days ending that date."""
    j = joined_hires(hires, departments)
    per = j.groupBy("department_id", "hire_date").agg(F.count("*").alias("hires"))
    day = F.datediff(F.col("hire_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("department_id").orderBy(day).rangeBetween(-29, 0)
    return per.withColumn("hires_30d", F.sum("hires").over(w))


def daily_hires_in_year(hires: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    """Joined hires per department id and UTC date in ``year`` (days with hires only)."""
    j = joined_hires(hires, departments, None, year)
    return j.groupBy("department_id", "hire_date").agg(F.count("*").alias("hires"))


def daily_count_profile(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Per department id: its non-zero daily counts sorted ascending and the number of zero days.

    The array holds at most one entry per calendar day, so it is bounded by
    the length of the year whatever the data size.
    """
    daily = daily_hires_in_year(hires, departments, year)
    return daily.groupBy("department_id").agg(
        F.sort_array(F.collect_list("hires")).alias("nonzero"),
        F.sum("hires").alias("total"),
        F.sum(F.col("hires").cast("double") * F.col("hires")).alias("sq"),
        F.max("hires").alias("max_daily"),
    ).withColumn("zeros", F.lit(days_in_year(year)) - F.size("nonzero"))


def kth_smallest_with_zeros(k: int) -> F.Column:
    """The k-th smallest of the 365 daily counts, zero days included (1-based)."""
    return F.when(F.lit(k) <= F.col("zeros"), F.lit(0).cast("long")).otherwise(
        F.element_at("nonzero", F.lit(k) - F.col("zeros"))
    )


def median_daily_hires_by_department(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Median (the 183rd smallest of 2021's 365 daily counts) and largest daily hires per department id."""
    p = daily_count_profile(hires, departments, year)
    median = kth_smallest_with_zeros(position(0.5, days_in_year(year)))
    return p.select("department_id", median.alias("median_daily"), "max_daily")


def hiring_spike_days(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Days whose count exceeds the department's daily mean by more than three standard deviations."""
    days = days_in_year(year)
    daily = daily_hires_in_year(hires, departments, year)
    stats = daily.groupBy("department_id").agg(
        (F.sum("hires") / F.lit(float(days))).alias("mean"),
        (F.sum(F.col("hires").cast("double") * F.col("hires")) / F.lit(float(days))).alias("m2"),
    ).withColumn("sd", F.sqrt(F.greatest(F.col("m2") - F.col("mean") * F.col("mean"), F.lit(0.0))))
    return (
        daily.join(stats, "department_id")
        .where(F.col("hires") > F.col("mean") + 3 * F.col("sd"))
        .select("department_id", "hire_date", "hires", ((F.col("hires") - F.col("mean")) / F.col("sd")).alias("z"))
    )


def departments_without_hires(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Distinct department rows with no hire timed in ``year``; NULL ids are always listed."""
    hired = timed_hires(hires, year).select(F.col("department_id").alias("id")).distinct()
    return departments.select("id", "department").distinct().join(hired, "id", "left_anti")


def jobs_without_hires(hires: DataFrame, jobs: DataFrame, year: int = 2021) -> DataFrame:
    """Distinct job rows with no hire timed in ``year``; NULL ids are always listed."""
    hired = timed_hires(hires, year).select(F.col("job_id").alias("id")).distinct()
    return jobs.select("id", "job").distinct().join(hired, "id", "left_anti")


def hire_time_span_by_department(hires: DataFrame) -> DataFrame:
    """First and last hire instant and hire count per department id (dimension not joined)."""
    t = timed_hires(hires).where(F.col("department_id").isNotNull())
    return t.groupBy("department_id").agg(
        F.min("hire_ts").alias("first_hire"), F.max("hire_ts").alias("last_hire"), F.count("*").alias("hires")
    )


def hires_by_weekday_hour(hires: DataFrame) -> DataFrame:
    """Hires by UTC weekday (1 = Monday) and hour of day."""
    t = timed_hires(hires)
    return t.groupBy(
        (F.weekday("hire_ts") + 1).cast("int").alias("weekday"), F.hour("hire_ts").cast("int").alias("hour")
    ).agg(F.count("*").alias("hires"))


def first_hire_per_department_job(hires: DataFrame) -> DataFrame:
    """Earliest hire instant per (department_id, job_id) and how many rows share it.

    Rows are first counted per instant, so the second aggregation sees one
    row per distinct instant and needs no join back to the fact table.
    """
    t = timed_hires(hires).where(F.col("department_id").isNotNull() & F.col("job_id").isNotNull())
    per_instant = t.groupBy("department_id", "job_id", "hire_ts").agg(F.count("*").alias("n"))
    return per_instant.groupBy("department_id", "job_id").agg(
        F.min("hire_ts").alias("first_hire"), F.min_by("n", "hire_ts").alias("at_first")
    )


def hires_rollup_department_job(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """Hires per (department, job) pair with department subtotals and a grand total."""
    j = joined_hires(hires, departments, jobs, year)
    r = j.rollup("department", "job").agg(F.count("*").alias("hires"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return r.select(level.cast("int").alias("level"), "department", "job", "hires")


def hires_rollup_time(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires per year, quarter and month with subtotals at each level and a total."""
    j = joined_hires(hires, departments, jobs).withColumn("month", F.month("hire_ts"))
    r = j.rollup("year", "quarter", "month").agg(F.count("*").alias("hires"), F.grouping_id().alias("gid"))
    level = (
        F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    )
    return r.select(
        level.cast("int").alias("level"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("month").cast("int").alias("month"),
        "hires",
    )


def longest_hiring_gap(hires: DataFrame) -> DataFrame:
    """Longest run of days between consecutive distinct hire dates per department id.

    When several gaps tie, the earliest one is reported.
    """
    t = timed_hires(hires).where(F.col("department_id").isNotNull())
    dates = t.select("department_id", "hire_date").distinct()
    w = Window.partitionBy("department_id").orderBy("hire_date")
    gaps = dates.withColumn("prev", F.lag("hire_date").over(w)).where(F.col("prev").isNotNull())
    gaps = gaps.withColumn("gap", F.datediff("hire_date", "prev"))
    return gaps.groupBy("department_id").agg(
        F.max("gap").cast("int").alias("gap_days"),
        F.min_by("prev", F.struct(-F.col("gap"), F.col("prev"))).alias("gap_start"),
    )


def hires_per_employee_id(hires: DataFrame) -> DataFrame:
    """Rows, distinct hire instants, and first and last instant per employee id."""
    t = with_hire_time(hires.where(F.col("id").isNotNull()))
    return t.groupBy("id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("hire_ts").alias("times"),
        F.min("hire_ts").alias("first_hire"),
        F.max("hire_ts").alias("last_hire"),
    )
