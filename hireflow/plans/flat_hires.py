"""One flat row per hire, with the department and job names in force when the hire was made.

Names change when uploads load into the dimension tables.  Each name is in force from the arrival of
its line until the next line with the same id arrives; before the first one, the name given in the
table holds.  A hire has to find the one interval that its time falls into.  Joined by id alone, it
would meet every name that the id ever had.  So intervals are listed under each month they touch, and
hires look up their id and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.functions.hire_time import hire_instant
from hireflow.operators.derive import derive
from hireflow.plans import uploads as up
from hireflow.plans.clean_tables import given_labels
from hireflow.schemas import DIMENSION_LABEL
from hireflow.session import checkpointed

FLAT_COLUMNS = ("id", "name", "hire_ts", "hire_year", "department_id", "department", "job_id", "job")


def _month(ts: Column | str) -> Column:
    """Months since year 0."""
    return F.year(ts) * 12 + F.month(ts)


def uploaded_names(uploads: DataFrame) -> DataFrame:
    """(target_table, id, since, label): every name that took effect, one for each id and arrival time."""
    lines = up.dimension_fields(up.loading_lines(uploads, up.DIMENSION_TARGETS)).where(F.col("id").isNotNull())
    since = F.col("received_at").cast("timestamp_ntz").alias("since")
    return lines.groupBy("target_table", "id", since).agg(F.max_by("label", F.struct("upload_id", "line_no")).alias("label"))


def names_by_month(given: DataFrame, changes: DataFrame, first: int, last: int) -> DataFrame:
    """(id, month, since, until, label) for every month from ``first`` - 1 to ``last`` in which a name holds.

    ``given`` (id, label) holds before all ``changes`` (id, since, label); its ``since`` is NULL.  The last
    name of an id has no ``until``.
    """
    all_names = given.select("id", F.lit(None).cast("timestamp_ntz").alias("since"), "label").unionByName(changes)
    until = F.lead("since").over(Window.partitionBy("id").orderBy(F.asc_nulls_first("since")))
    spans = all_names.withColumn("until", until)
    months = F.sequence(F.coalesce(_month("since"), F.lit(first - 1)), F.coalesce(_month("until"), F.lit(last)))
    return spans.select("id", F.explode(months).alias("month"), "since", "until", "label")


def flat_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every row of ``hires`` once, with its UTC time and year and the names of its department and job.

    A hire without a valid time takes the names given in the tables.
    """
    changes = checkpointed(uploaded_names(uploads))
    # Two numbers: the first and last month in which a name changed.
    first, last = changes.agg(F.min(_month("since")), F.max(_month("since"))).first()
    first, last = first or 0, last or 0
    rows = derive(hires, {"hire_ts": hire_instant("datetime")})
    in_range = F.greatest(F.lit(first - 1), F.least(F.lit(last), _month("hire_ts")))
    rows = rows.withColumn("__month", F.when(F.col("hire_ts").isNull(), first - 1).otherwise(in_range))
    for table, dim, key in (("departments", departments, "department_id"), ("jobs", jobs, "job_id")):
        label = DIMENSION_LABEL[table]
        given = given_labels(dim, label).withColumnRenamed(label, "label")
        names = names_by_month(given, changes.where(F.col("target_table") == table).drop("target_table"), first, last)
        names = names.select(F.col("id").alias("__id"), F.col("month").alias("__of"), "since", "until", F.col("label").alias(label))
        holds = (F.col("since").isNull() | (F.col("hire_ts") >= F.col("since"))) & (
            F.col("until").isNull() | F.col("hire_ts").isNull() | (F.col("hire_ts") < F.col("until"))
        )
        rows = rows.join(names, (F.col(key) == F.col("__id")) & (F.col("__month") == F.col("__of")) & holds, "left")
        rows = rows.drop("__id", "__of", "since", "until")
    return rows.withColumn("hire_year", F.year("hire_ts")).select(*FLAT_COLUMNS)
