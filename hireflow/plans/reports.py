"""The two hiring reports and their building blocks.

*Hires by quarter* counts one year's hires per department name and job
title, one column per calendar quarter.  *Departments above the mean* lists
the departments whose hires in a year exceed that year's mean hires per
distinct department name.

Both reports join the fact table to small dimension tables: the dimensions
are broadcast after a size check, the year filter runs before the joins
(with a string-range pre-filter that reaches the Parquet reader), and the
quarter pivot is a single aggregation with map-side partial counts, so a
department holding a large share of the rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.functions.hire_time import in_year, with_hire_time, year_prefilter
from hireflow.operators.joins import join_dimension

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def timed_hires(hires: DataFrame, year: int | None = None, text_col: str = "datetime") -> DataFrame:
    """Fact rows with a valid hire time (``hire_ts``, ``hire_date``, ``year``, ``quarter``).

    With ``year`` only rows whose UTC hire time falls in that year are kept.
    """
    df = hires
    if year is not None:
        df = df.where(year_prefilter(text_col, year))
    df = with_hire_time(df, text_col)
    if year is not None:
        return df.where(in_year("hire_ts", year))
    return df.where(F.col("hire_ts").isNotNull())


def joined_hires(
    hires: DataFrame,
    departments: DataFrame | None = None,
    jobs: DataFrame | None = None,
    year: int | None = None,
) -> DataFrame:
    """Timed hires joined to the given dimensions by inner equi-joins.

    NULL or unknown keys drop a hire; a repeated dimension id repeats it.
    """
    df = timed_hires(hires, year)
    if departments is not None:
        df = join_dimension(df, departments, "department_id", keep=["department"])
    if jobs is not None:
        df = join_dimension(df, jobs, "job_id", keep=["job"])
    return df


def quarter_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with zero-filled counts of rows in each quarter."""
    return df.groupBy(*keys).agg(
        *[F.count_if(F.col("quarter") == i + 1).alias(q) for i, q in enumerate(QUARTERS)]
    )


def hires_by_quarter(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021
) -> DataFrame:
    """Hires in ``year`` per (department, job) name pair, one column per quarter.

    Ordered by department, then job, by code point with NULL first.
    """
    joined = joined_hires(hires, departments, jobs, year)
    return quarter_counts(joined, ["department", "job"]).orderBy(
        F.asc_nulls_first("department"), F.asc_nulls_first("job")
    )


def hires_by_quarter_all_years(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """The quarterly report for every year at once."""
    joined = joined_hires(hires, departments, jobs)
    return quarter_counts(joined, ["year", "department", "job"])


def department_totals(hires: DataFrame, departments: DataFrame, year: int | None = None) -> DataFrame:
    """Joined hires per (year, department_id, department); jobs are not joined."""
    joined = joined_hires(hires, departments, None, year)
    return joined.groupBy("year", "department_id", "department").agg(F.count("*").alias("hires"))


def yearly_means(totals: DataFrame) -> DataFrame:
    """Per year: all joined hires, distinct non-NULL department names and their quotient.

    The mean divides by distinct names, not ids: two ids sharing a name count once.
    """
    return totals.groupBy("year").agg(
        F.sum("hires").alias("total_hires"),
        F.count_distinct("department").alias("departments"),
    ).withColumn("mean", F.try_divide(F.col("total_hires").cast("double"), F.col("departments")))


def departments_above_mean(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Departments whose hires in ``year`` are strictly above the mean per distinct name.

    The mean is an uncorrelated scalar subquery over the per-department
    totals, evaluated once; totals are computed once and read twice.
    """
    totals = department_totals(hires, departments, year)
    mean = yearly_means(totals).select("mean")
    return (
        totals.where(F.col("hires") > mean.scalar())
        .select("department_id", "department", F.col("hires").alias("num_contrata"))
        .orderBy(F.desc("num_contrata"), F.asc("department_id"), F.asc_nulls_first("department"))
    )


def departments_above_mean_all_years(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """The above-the-mean report for every year, each year against its own mean."""
    totals = department_totals(hires, departments)
    means = yearly_means(totals).select("year", "mean")
    return (
        # One row per calendar year: a bounded side.
        totals.join(F.broadcast(means), "year")
        .where(F.col("hires") > F.col("mean"))
        .select("year", "department_id", "department", F.col("hires").alias("num_contrata"))
    )


def yearly_mean_hires_per_department(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """For every year, the mean that the above-the-mean report compares against."""
    return yearly_means(department_totals(hires, departments))


def department_year_hires(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Joined hires per year, department id and name."""
    return department_totals(hires, departments).select("year", "department_id", "department", "hires")


OUTCOMES = ("no_time", "other_year", "no_department", "no_job", "repeated", "counted")


def reconcile_report_with_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021) -> DataFrame:
    """How the quarterly report of ``year`` counts each hire row, or why it leaves the row out.

    Returns one row per outcome, in all six: ``hire_rows`` with it, and ``report_hires``, how often the
    report counts them.  A repeated dimension id multiplies a hire in the report; here the hire is joined
    to the number of rows that its id has, so it stays one row.
    """
    rows = with_hire_time(hires)
    for dim, key, n in ((departments, "department_id", "__departments"), (jobs, "job_id", "__jobs")):
        rows = join_dimension(rows, dim.groupBy("id").agg(F.count("*").alias(n)), key, how="left")
    pairs = F.col("__departments") * F.col("__jobs")
    outcome = (
        F.when(F.col("hire_ts").isNull(), "no_time")
        .when(~in_year("hire_ts", year), "other_year")
        .when(F.col("__departments").isNull(), "no_department")
        .when(F.col("__jobs").isNull(), "no_job")
        .when(pairs > 1, "repeated")
        .otherwise("counted")
    )
    rows = rows.select(outcome.alias("outcome"), pairs.alias("pairs"))
    of = {o: F.col("outcome") == o for o in OUTCOMES}
    counted = {o: F.sum(F.when(of[o], F.col("pairs"))) if o in ("repeated", "counted") else F.lit(0) for o in OUTCOMES}
    one = [
        F.struct(F.lit(o).alias("outcome"), F.count_if(of[o]).alias("hire_rows"), F.coalesce(counted[o], F.lit(0)).cast("long").alias("report_hires"))
        for o in OUTCOMES
    ]
    return rows.agg(F.array(*one).alias("outcomes")).select(F.inline("outcomes"))
