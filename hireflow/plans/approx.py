"""Approximate and sampled views: distinct names, daily quantiles, top jobs, stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.plans.analytics import daily_count_profile, days_in_year, kth_smallest_with_zeros, position

# Daily-count quantiles reported, with their column names.
QUANTILES = ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_distinct_names_per_department(hires: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct employee names per department id (HyperLogLog++ sketch).

    Sketches merge map-side, so the shuffle carries one small sketch per
    department and task regardless of how many rows a department has.
    """
    t = hires.where(F.col("name").isNotNull() & F.col("department_id").isNotNull())
    return t.groupBy("department_id").agg(F.approx_count_distinct("name", rsd).alias("names_approx"))


def approx_daily_hire_quantiles(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Median, 90th and 99th percentile of a department's 365 daily hire counts in ``year``.

    Only days with hires are materialised; zero days are accounted for by
    position, so the values are exact order statistics at positions
    ceil(q * days), for 2021 the 183rd, 329th and 362nd of 365.
    """
    p = daily_count_profile(hires, departments, year)
    days = days_in_year(year)
    return p.select(
        "department_id",
        *[kth_smallest_with_zeros(position(q, days)).alias(name) for q, name in QUANTILES],
    )


def approx_top_jobs(hires: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` job ids with most hires.

    Counts come from one aggregation pass with map-side partial counts, so
    they carry no error at all; the top-k cut is taken on the aggregated
    counts, which hold one row per job id.
    """
    counts = hires.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.count("*").alias("hires_approx"))
    return counts.orderBy(F.desc("hires_approx"), F.asc("job_id")).limit(k)


def sample_hires_by_department(hires: DataFrame, fraction: float = 0.01, seed: int = 42,
                               fractions: dict | None = None) -> DataFrame:
    """A Bernoulli sample kept independently per row within each department stratum.

    ``fractions`` may give a different rate per department id; others use
    ``fraction``.  NULL department ids form their own stratum.  The draw
    depends on the seed and on the row's place in its Parquet file, so the same
    seed gives the same sample however the files are split over tasks.
    """
    rate = F.lit(fraction)
    if fractions:
        rate = F.coalesce(
            F.try_element_at(F.create_map(*[F.lit(x) for kv in fractions.items() for x in kv]), F.col("department_id")),
            F.lit(fraction),
        )
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return hires.where(F.pmod(draw, F.lit(2**53)) / F.lit(2**53) < rate)
