"""Run one job, or one command on a table, from the command line.

    python -m hireflow hires_by_quarter /data/hiring --out /data/reports/hires_by_quarter
    python -m hireflow --list
    python -m hireflow append jobs /data/incoming --tables /data/hiring
    python -m hireflow backup jobs before_cleanup --backups /data/backups --strict
    python -m hireflow restore jobs before_cleanup --backups /data/backups

Without ``--out`` a job's first rows are printed; with it the result is written
as Parquet (or JSON lines with ``--format json``).

The commands append CSV files to a table, back it up and restore it.  The table is one
of the folder ``--tables``, else one of the session's catalog (``--database``, or the
current one).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hireflow import jobs
from hireflow.plans.backup import backup_table, restore_table
from hireflow.session import build_session
from hireflow.sources.catalog_tables import CatalogTables
from hireflow.sources.csv_files import append_csv
from hireflow.sources.table_store import TableStore

COMMANDS = ("append", "backup", "restore")


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in ("working_store", "report_year")
    )


def _table_command(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="hireflow", description="Append to, back up or restore one table.")
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("table", help="name of the table")
    parser.add_argument("source", help="append: CSV file or folder; backup and restore: name of the backup")
    parser.add_argument("--tables", help="folder holding <table>.parquet; default: the session's catalog")
    parser.add_argument("--database", help="catalog database; default: the current one")
    parser.add_argument("--backups", help="folder of the backups (backup and restore)")
    parser.add_argument("--strict", action="store_true", help="back up only rows that keep the registered schema")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    if args.command != "append" and not args.backups:
        parser.error("--backups is required")
    spark = build_session(args.master)
    tables = TableStore(spark, args.tables) if args.tables else CatalogTables(spark, args.database)
    if args.command == "append":
        append_csv(tables, args.source, args.table)
    elif args.command == "backup":
        backup_table(tables, args.table, args.backups, args.source, strict=args.strict)
    else:
        restore_table(tables, args.table, args.backups, args.source)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in COMMANDS:
        return _table_command(argv)
    parser = argparse.ArgumentParser(prog="hireflow", description="Run a hireflow job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--year", type=int, help="year for the yearly reports (default 2021)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.data_dir:
        parser.error("a job name and a data folder are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    if args.year is not None:
        spark.conf.set(jobs.YEAR_SETTING, str(args.year))
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "json":
            writer.option("ignoreNullFields", "false").json(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
