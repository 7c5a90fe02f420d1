"""Data-quality audits of the three hiring tables.

The tables are bags of appended batches, so the audits look for repeated
rows, ids loaded with conflicting values, names that differ only in case or
spacing, rows the reports silently drop, and values a strict backup would
refuse.  All are single-pass aggregations (partial counts before the
shuffle), so a heavily repeated row or key never gathers in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hireflow.functions.hire_time import hire_instant, with_hire_time
from hireflow.functions.names import WHITE_SPACE, normalised_name
from hireflow.operators.derive import derive
from hireflow.schemas import DIMENSION_LABEL, HIRED_EMPLOYEES, strict_violation

FACT_COLUMNS = [f.name for f in HIRED_EMPLOYEES.fields]

# Kinds of name anomaly, in report order, and the longest ordinary name.
NAME_KINDS = ("null", "empty", "padded", "double_space", "long")
LONG_NAME_CHARS = 100


def row_copies(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each distinct row (NULL equal to NULL) with its number of copies."""
    return df.groupBy(*(cols or df.columns)).agg(F.count("*").alias("copies"))


def exact_duplicate_hires(hires: DataFrame) -> DataFrame:
    """Distinct fact rows that occur two or more times."""
    return row_copies(hires, FACT_COLUMNS).where(F.col("copies") >= 2)


def conflicting_hire_ids(hires: DataFrame) -> DataFrame:
    """Non-NULL employee ids carried by two or more distinct rows."""
    distinct_rows = row_copies(hires.where(F.col("id").isNotNull()), FACT_COLUMNS)
    return (
        distinct_rows.groupBy("id")
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("versions"))
        .where(F.col("versions") >= 2)
    )


def distinct_hired_employees(hires: DataFrame) -> DataFrame:
    """The fact table with repeated rows removed."""
    return hires.select(*FACT_COLUMNS).distinct()


def _column_profile(df: DataFrame, table: str) -> DataFrame:
    aggs = [F.count("*").alias("rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == "").alias(f"e__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"e__{f.name}"))
    one = df.agg(*aggs)
    entries = ", ".join(
        f"'{f.name}', `n__{f.name}`, `e__{f.name}`" for f in df.schema.fields
    )
    stacked = one.selectExpr(
        "rows", f"stack({len(df.schema.fields)}, {entries}) as (column_name, nulls, empties)"
    )
    return stacked.select(
        F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "empties"
    )


def column_null_profile(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """NULL and empty-string counts for every column of the three tables."""
    parts = [
        _column_profile(hires, "hired_employees"),
        _column_profile(departments, "departments"),
        _column_profile(jobs, "jobs"),
    ]
    return reduce(DataFrame.unionByName, parts)


def name_anomalies(hires: DataFrame) -> DataFrame:
    """Counts of missing, empty, padded, doubly spaced and overly long names."""
    n = F.col("name")
    checks = {
        "null": n.isNull(),
        "empty": n == "",
        "padded": (n != "") & n.rlike(f"^{WHITE_SPACE}|{WHITE_SPACE}$"),
        "double_space": n.rlike(f"{WHITE_SPACE}{{2}}"),
        "long": F.char_length(n) > LONG_NAME_CHARS,
    }
    one = hires.agg(*[F.count_if(checks[k]).alias(k) for k in NAME_KINDS])
    entries = ", ".join(f"'{k}', `{k}`" for k in NAME_KINDS)
    return one.selectExpr(f"stack({len(NAME_KINDS)}, {entries}) as (kind, rows)")


def possible_duplicate_hires(hires: DataFrame) -> DataFrame:
    """(normalised name, department, hire date) groups carrying two or more distinct ids."""
    t = derive(hires, {"hire_date": F.to_date(hire_instant("datetime")), "normalised": normalised_name("name")})
    t = t.where(
        F.col("normalised").isNotNull()
        & F.col("hire_date").isNotNull()
        & F.col("department_id").isNotNull()
        & F.col("id").isNotNull()
    )
    return (
        t.groupBy("normalised", "department_id", "hire_date")
        .agg(F.count_distinct("id").alias("ids"), F.count("*").alias("rows"))
        .where(F.col("ids") >= 2)
    )


def _labelled(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Both dimensions as (table_name, id, label)."""
    d = departments.select(F.lit("departments").alias("table_name"), "id", F.col(DIMENSION_LABEL["departments"]).alias("label"))
    j = jobs.select(F.lit("jobs").alias("table_name"), "id", F.col(DIMENSION_LABEL["jobs"]).alias("label"))
    return d.unionByName(j)


def duplicate_dimension_ids(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dimension ids on two or more rows, with their number of distinct names."""
    return (
        _labelled(departments, jobs)
        .where(F.col("id").isNotNull())
        .groupBy("table_name", "id")
        .agg(F.count("*").alias("rows"), F.count_distinct("label").alias("names"))
        .where(F.col("rows") >= 2)
    )


def shared_dimension_names(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Names carried by two or more distinct ids (exact comparison)."""
    return (
        _labelled(departments, jobs)
        .where(F.col("id").isNotNull() & F.col("label").isNotNull())
        .groupBy("table_name", F.col("label").alias("name"))
        .agg(F.count_distinct("id").alias("ids"))
        .where(F.col("ids") >= 2)
    )


def near_duplicate_dimension_names(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Normalised names shared by two or more distinct exact names."""
    t = derive(_labelled(departments, jobs), {"normalised": normalised_name("label")})
    return (
        t.where(F.col("normalised").isNotNull())
        .groupBy("table_name", "normalised")
        .agg(F.count_distinct("label").alias("variants"), F.count_distinct("id").alias("ids"))
        .where(F.col("variants") >= 2)
    )


def orphan_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fact rows whose department or job is NULL or unknown, with which of the two holds."""
    d_ids = departments.where(F.col("id").isNotNull()).select(F.col("id").alias("__d")).distinct()
    j_ids = jobs.where(F.col("id").isNotNull()).select(F.col("id").alias("__j")).distinct()
    t = hires.join(d_ids, hires["department_id"] == d_ids["__d"], "left").join(
        j_ids, F.col("job_id") == j_ids["__j"], "left"
    )
    t = t.withColumn("missing_department", F.col("__d").isNull()).withColumn(
        "missing_job", F.col("__j").isNull()
    )
    return t.where(F.col("missing_department") | F.col("missing_job")).select(
        *FACT_COLUMNS, "missing_department", "missing_job"
    )


def parse_hire_times(hires: DataFrame) -> DataFrame:
    """Each fact row's time text as a UTC instant, date, year and quarter (NULL when invalid)."""
    t = with_hire_time(hires)
    return t.select(
        "id", "datetime", "hire_ts", "hire_date",
        F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
    )


def invalid_hire_times(hires: DataFrame) -> DataFrame:
    """Distinct non-NULL time texts that are not valid hire times, with their row counts."""
    bad = derive(hires, {"hire_ts": hire_instant("datetime")}).where(
        F.col("datetime").isNotNull() & F.col("hire_ts").isNull()
    )
    return bad.groupBy("datetime").agg(F.count("*").alias("rows"))


def backup_schema_violations(hires: DataFrame) -> DataFrame:
    """Fact rows that a strict backup would refuse: a NULL or a non-32-bit integer."""
    return hires.select(*FACT_COLUMNS).where(strict_violation(hires, HIRED_EMPLOYEES))
