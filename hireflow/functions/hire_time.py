"""Hire time parsing.

The fact table keeps the hire instant as text.  A valid time is exactly
``YYYY-MM-DDTHH:MM:SS`` followed by ``Z`` or an offset ``+HH:MM`` / ``-HH:MM``;
it is converted to a UTC instant (a timestamp without time zone).  NULL,
empty or other text, and impossible dates such as 30 February, give no time.

Parsing uses only built-in expressions, so it stays inside whole-stage code
generation and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed-width layout: 19 characters of local time, then Z or +HH:MM / -HH:MM.
ISO_HIRE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def hire_instant(text: Column | str) -> Column:
    """UTC instant (timestamp_ntz) of an ISO-8601 hire time, or NULL when it is not valid."""
    t = F.col(text) if isinstance(text, str) else text
    local = F.try_make_timestamp_ntz(
        _part(t, 1, 4), _part(t, 6, 2), _part(t, 9, 2),
        _part(t, 12, 2), _part(t, 15, 2), _part(t, 18, 2),
    )
    sign = F.when(F.substring(t, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        F.substring(t, 20, 1) == "Z", F.lit(0)
    ).otherwise(sign * (_part(t, 21, 2) * 60 + _part(t, 24, 2)))
    utc = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(t.rlike(ISO_HIRE_TIME), utc)


def with_hire_time(df: DataFrame, text_col: str = "datetime", prefix: str = "hire_") -> DataFrame:
    """Add ``hire_ts``, ``hire_date``, ``year`` and ``quarter`` computed from the time text.

    The instant is computed once per row (see ``operators.derive``), so
    filters on these columns do not repeat the parsing.
    """
    from hireflow.operators.derive import derive

    ts = f"{prefix}ts"
    return (
        derive(df, {ts: hire_instant(text_col)})
        .withColumn(f"{prefix}date", F.to_date(F.col(ts)))
        .withColumn("year", F.year(F.col(ts)))
        .withColumn("quarter", F.quarter(F.col(ts)))
    )


def year_prefilter(text_col: str, year: int) -> Column:
    """A cheap superset filter on the raw text for hires in ``year`` (UTC).

    An offset moves the UTC date by at most one day, so a hire in ``year`` is
    written between the last day of the year before and the first day of the
    year after.  The comparison is on the plain string column, so Spark can
    push it to the Parquet reader and skip row groups.
    """
    c = F.col(text_col)
    return (c >= F.lit(f"{year - 1:04d}-12-31")) & (c < F.lit(f"{year + 1:04d}-01-02"))


def in_year(ts_col: str, year: int) -> Column:
    """Half-open range test on a UTC instant, cheaper than extracting the year."""
    return (F.col(ts_col) >= F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")) & (
        F.col(ts_col) < F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    )
