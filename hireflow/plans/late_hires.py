"""How many hires of recent quarters are still to come, judged by how late earlier ones arrived.

Uploaded hires are counted by hire quarter and arrival quarter.  From then on the data are a small
triangle, as later quarters have had less time to fill up.  What quarters gained from one delay to the
next gives a growth factor, and a quarter is expected to grow by all factors it has yet to see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.functions.hire_time import with_hire_time
from hireflow.plans.uploads import hire_fields, loading_lines
from hireflow.session import checkpointed


def _quarter_number(time: str) -> Column:
    return F.year(time) * 4 + F.quarter(time) - 1


def growth_factors(counts: DataFrame, last: int) -> DataFrame:
    """(delay, factor): how much quarters grew from this delay to the next, over those old enough to tell.

    ``counts`` has the rows ``n`` of each hire quarter ``hired`` by ``delay``.  A delay at which no quarter had rows is missing.
    """
    first_seen, until = F.greatest(F.col("delay") - 1, F.lit(0)), last - 1 - F.col("hired")
    grown = counts.where(first_seen <= until).select("delay", "n", F.explode(F.sequence(first_seen, until)).alias("at"))
    before = F.sum(F.when(F.col("delay") <= F.col("at"), F.col("n")))
    return grown.groupBy(F.col("at").alias("delay")).agg((F.sum("n") / before).alias("factor")).where("factor IS NOT NULL")


def estimate_unreported_hires(uploads: DataFrame) -> DataFrame:
    """Per quarter with arrivals: the hires reported so far and the number expected in the end.

    Quarters between the first and the last arrival have a row even if nobody was hired.  Repeated
    uploads count again.  Without any timed hires the result is empty.
    """
    lines = with_hire_time(hire_fields(loading_lines(uploads, ("hired_employees",)))).where("hire_ts IS NOT NULL")
    counts = lines.groupBy(_quarter_number("hire_ts").alias("hired"), _quarter_number("received_at").alias("arrived")).agg(F.count("*").alias("n"))
    counts = checkpointed(counts)
    first, last = counts.agg(F.min("arrived"), F.max("arrived")).first()
    spark = uploads.sparkSession
    if first is None:
        return spark.createDataFrame([], "year int, quarter int, reported long, expected double")
    inside = counts.where(F.col("hired").between(first, last)).withColumn("delay", F.greatest(F.col("arrived") - F.col("hired"), F.lit(0)))
    reported = inside.groupBy("hired").agg(F.sum("n").alias("reported"))
    # A quarter has seen the delays below last - hired; one row for each factor that is still to come.
    factors = growth_factors(inside, last)
    quarters = spark.range(first, last + 1).select(F.col("id").cast("int").alias("hired")).join(reported, "hired", "left")
    ahead = quarters.join(factors, factors["delay"] >= last - quarters["hired"], "left")
    ahead = ahead.groupBy("hired", F.coalesce("reported", F.lit(0)).alias("reported")).agg(F.sort_array(F.collect_list(F.struct("delay", "factor"))).alias("ahead"))
    expected = F.aggregate("ahead", F.col("reported").cast("double"), lambda total, x: total * F.coalesce(x["factor"], F.lit(1.0)))
    return ahead.select(
        F.floor(F.col("hired") / 4).cast("int").alias("year"), (F.col("hired") % 4 + 1).cast("int").alias("quarter"), "reported", expected.alias("expected")
    )
