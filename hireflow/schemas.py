"""Fixed schemas of the three hiring tables and the strict backup record schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIRED_EMPLOYEES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
    ]
)

DEPARTMENTS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("department", T.StringType())]
)

JOBS = T.StructType([T.StructField("id", T.LongType()), T.StructField("job", T.StringType())])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "hired_employees": HIRED_EMPLOYEES,
    "departments": DEPARTMENTS,
    "jobs": JOBS,
}

# Label column of each dimension table.
DIMENSION_LABEL = {"departments": "department", "jobs": "job"}

# Bounds of the 32-bit Avro "int" used by the registered backup records.
INT32_MIN = -2147483648
INT32_MAX = 2147483647


def project_by_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's fields by name and in order; a missing field fails analysis."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def strict_violation(df: DataFrame, schema: T.StructType) -> Column:
    """True when a row cannot be encoded under the strict record schema.

    Every field is non-NULL and integers must fit in 32 bits.
    """
    checks = []
    for f in schema.fields:
        c = F.col(f.name)
        checks.append(c.isNull())
        if isinstance(f.dataType, T.LongType):
            checks.append((c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX)))
    out = checks[0]
    for c in checks[1:]:
        out = out | F.coalesce(c, F.lit(False))
    return out


def conform_strict(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project to the schema and narrow integers to 32 bits, failing the job on any violation.

    The check runs inside the write's own tasks (``raise_error``), so a bad row
    stops the whole job instead of producing a partial backup.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        msg = F.lit(f"strict backup: NULL or out-of-range value in column {f.name}")
        bad = c.isNull()
        target: T.DataType = f.dataType
        if isinstance(f.dataType, T.LongType):
            bad = bad | (c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX))
            target = T.IntegerType()
        cols.append(
            F.when(bad, F.raise_error(msg)).otherwise(c).cast(target).alias(f.name)
        )
    return df.select(*cols)
