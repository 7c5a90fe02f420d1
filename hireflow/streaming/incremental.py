"""Incremental loading of the uploads table, recorded in a ledger.

Each run first sets aside the uploads already decided (loaded, or found not
to load), so only newly received uploads are parsed.  Run ``k`` writes its
table rows to ``run=k`` folders and commits by writing its ledger entries
last; a run that stopped before its ledger entries is redone under the
same number, overwriting its partial output.  So a stop at any point
followed by a restart gives the same tables as one uninterrupted run, with
every upload loaded exactly once.  Uploads never change once received, so
an upload decided not to load stays that way.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hireflow.plans import reports, uploads as up
from hireflow.schemas import TABLE_SCHEMAS
from hireflow.session import checkpointed, table_path
from hireflow.sources.table_store import HadoopFiles, publish_tables
from hireflow.streaming.batch_output import BATCH_COLUMN, BatchOutput

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)
REJECTED_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType())])
LEDGER = "_ledger"
REJECTED = "_rejected"


def _next_run(ledger: DataFrame) -> int:
    last = ledger.agg(F.max(BATCH_COLUMN)).first()[0]
    return 1 if last is None else int(last) + 1


class _Run:
    """The uploads of one run: new uploads parsed once and kept for the run's jobs."""

    def __init__(self, uploads: DataFrame, decided: DataFrame, until: _dt.datetime | None, targets: tuple[str, ...]):
        scoped = uploads.where(F.col("target_table").isin(*targets))
        if until is not None:
            scoped = scoped.where(F.col("received_at") <= F.lit(until).cast("timestamp_ntz"))
        fresh = scoped.join(decided, "upload_id", "left_anti")
        self.lines = up.parse_lines(fresh).persist()
        self.status = up.upload_status(self.lines).persist()

    def loaded(self) -> DataFrame:
        return self.status.where("loads").select(
            "upload_id", "target_table", "received_at", F.col("lines").alias("rows_loaded")
        )

    def rejected(self) -> DataFrame:
        return self.status.where(~F.col("loads")).select("upload_id")

    def loading_lines(self) -> DataFrame:
        return self.lines.join(self.status.where("loads").select("upload_id"), "upload_id", "left_semi")

    def close(self) -> None:
        self.status.unpersist()
        self.lines.unpersist()


class IncrementalLoader:
    """Loads uploads into ``<work>/tables/<table>/run=<k>`` folders, once each."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.start: dict[str, DataFrame] = {}
        self.out = BatchOutput(spark, f"{work}/tables")
        # BatchOutput's folder column doubles as the run number.
        self.ledger_out = BatchOutput(spark, f"{work}/ledger")

    def ledger(self) -> DataFrame:
        return self.ledger_out.read(LEDGER, LEDGER_SCHEMA)

    def decided(self) -> DataFrame:
        return self.ledger().select("upload_id").unionByName(self.ledger_out.read(REJECTED, REJECTED_SCHEMA).select("upload_id"))

    def table(self, name: str) -> DataFrame:
        loaded = self.out.read(name, TABLE_SCHEMAS[name]).drop(BATCH_COLUMN)
        return self.start[name].unionByName(loaded) if name in self.start else loaded

    def seed(self, tables: dict[str, DataFrame]) -> None:
        """Set the starting rows of each table.  They are read where they are, never copied."""
        self.start = {name: df.select(*TABLE_SCHEMAS[name].fieldNames()) for name, df in tables.items()}

    def run(self, uploads: DataFrame, until: _dt.datetime | None = None) -> int:
        """Load every new upload that loads; return the number of uploads loaded in this run."""
        run = _next_run(self.ledger())
        batch = _Run(uploads, self.decided(), until, up.KNOWN_TARGETS)
        try:
            loaded = batch.loaded()
            n = loaded.count()
            lines = batch.loading_lines()
            hires = up.hire_fields(lines.where(F.col("target_table") == "hired_employees"))
            self.out.write("hired_employees", run, hires.select(*TABLE_SCHEMAS["hired_employees"].fieldNames()))
            dims = up.dimension_fields(lines.where(F.col("target_table").isin(*up.DIMENSION_TARGETS)))
            for table, label in (("departments", "department"), ("jobs", "job")):
                self.out.write(table, run, dims.where(F.col("target_table") == table).select("id", F.col("label").alias(label)))
            self.ledger_out.write(REJECTED, run, batch.rejected())
            self.ledger_out.write(LEDGER, run, loaded)
            return n
        finally:
            batch.close()


def ingest_uploads_incremental(loader: IncrementalLoader, uploads: DataFrame, until: _dt.datetime | None = None) -> DataFrame:
    """Run the loader once and return the ledger: one row per loaded upload."""
    loader.run(uploads, until)
    return loader.ledger().select("upload_id", "target_table", "rows_loaded")


PAIR = ["department", "job"]
REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PAIR] + [T.StructField(q, T.LongType()) for q in reports.QUARTERS]
)
# A report row as it stood after one upload; uploads are folded in by run, arrival and id.
POSITION = [T.StructField("run", T.LongType()), T.StructField("received_at", T.TimestampNTZType()), T.StructField("upload_id", T.LongType())]
CHANGES_SCHEMA = T.StructType(POSITION + list(REPORT_SCHEMA.fields))
LOADED_SCHEMA = T.StructType(POSITION[:1] + list(LEDGER_SCHEMA.fields))
# Version folders have names of this many digits.
VERSION_DIGITS = 9


class IncrementalReport:
    """The stored quarterly report, kept current as hire uploads load.

    Every run reads the last version of the report, folds the new uploads into it and publishes the
    next version: the report, each upload's changes to it, and the uploads that it now includes.
    These appear together, by one rename.  So a run that stops at any point leaves the version
    before it, and running again counts every upload once.  Reading the report sums nothing up.
    """

    def __init__(self, spark: SparkSession, work: str, departments: DataFrame, jobs: DataFrame, year: int = 2021):
        self.spark = spark
        self.departments = departments
        self.jobs = jobs
        self.year = year
        self.root = f"{work}/versions"
        self.files = HadoopFiles(spark)

    def _version(self, number: int) -> str:
        return f"{self.root}/{number:0{VERSION_DIGITS}d}"

    def last_version(self) -> int | None:
        numbers = [int(n) for n in self.files.names(self.root) if n.isdigit()]
        return max(numbers, default=None)

    def _all_versions(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(table_path(f"{self.root}/{'[0-9]' * VERSION_DIGITS}", name))

    def _stored(self, version: int) -> DataFrame:
        return self.spark.read.schema(REPORT_SCHEMA).parquet(table_path(self._version(version), "report"))

    def start(self, hires: DataFrame) -> None:
        """Store the report over the fact table; nothing to do if a report is stored already."""
        if self.last_version() is not None:
            return
        report = reports.quarter_counts(reports.joined_hires(hires, self.departments, self.jobs, self.year), PAIR)
        nothing = {"changes": CHANGES_SCHEMA, "loaded": LOADED_SCHEMA, "rejected": REJECTED_SCHEMA}
        empty = {name: self.spark.createDataFrame([], schema) for name, schema in nothing.items()}
        publish_tables(self.spark, self._version(0), {"report": report, **empty})

    def ledger(self) -> DataFrame:
        """The uploads that the stored report includes."""
        return self._all_versions("loaded", LOADED_SCHEMA).drop("run")

    def run(self, uploads: DataFrame, until: _dt.datetime | None = None) -> int:
        """Fold every new loading hire upload into the report; return how many were added."""
        last = self.last_version()
        if last is None:
            raise RuntimeError("start the report before folding uploads into it")
        decided = self.ledger().select("upload_id").unionByName(self._all_versions("rejected", REJECTED_SCHEMA))
        batch = _Run(uploads, decided, until, ("hired_employees",))
        try:
            loaded = batch.loaded()
            rows = up.hire_fields(batch.loading_lines())
            joined = reports.joined_hires(rows, self.departments, self.jobs, self.year)
            added = reports.quarter_counts(joined, ["received_at", "upload_id", *PAIR])
            before = self._stored(last).withColumns({"received_at": F.lit(None).cast("timestamp_ntz"), "upload_id": F.lit(None).cast("long")})
            steps = checkpointed(before.unionByName(added))
            # The stored row has no arrival, so it comes first and every upload adds to it.
            so_far = Window.partitionBy(*PAIR).orderBy(F.asc_nulls_first("received_at"), "upload_id").rowsBetween(Window.unboundedPreceding, 0)
            run = F.lit(last + 1).cast("long").alias("run")
            changes = steps.select(run, "received_at", "upload_id", *PAIR, *[F.sum(q).over(so_far).alias(q) for q in reports.QUARTERS])
            tables = {
                "report": steps.groupBy(*PAIR).agg(*[F.sum(q).alias(q) for q in reports.QUARTERS]),
                "changes": changes.where("upload_id IS NOT NULL"),
                "loaded": loaded.select(run, "*"),
                "rejected": batch.rejected(),
            }
            publish_tables(self.spark, self._version(last + 1), tables)
            return loaded.count()
        finally:
            batch.close()

    def report(self, after_upload: int | None = None) -> DataFrame:
        """The stored report, or the report as it stood right after one of its uploads was folded in."""
        if after_upload is None:
            rows = self._stored(self.last_version())
        else:
            position = F.struct("run", "received_at", "upload_id")
            changes = self._all_versions("changes", CHANGES_SCHEMA).withColumn("position", position)
            included = self._all_versions("loaded", LOADED_SCHEMA).where(F.col("upload_id") == after_upload)
            upto = included.select(F.max(position)).scalar()
            start = self._stored(0).withColumn("position", F.lit(None).cast(changes.schema["position"].dataType))
            known = start.unionByName(changes.where(F.col("position") <= upto).drop("run", "received_at", "upload_id"))
            newest = F.max_by(F.struct(*reports.QUARTERS), F.struct(F.col("position").isNotNull(), "position"))
            rows = known.groupBy(*PAIR).agg(newest.alias("row")).select(*PAIR, "row.*")
        return rows.orderBy(*[F.asc_nulls_first(c) for c in PAIR])
