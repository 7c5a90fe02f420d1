"""Avro backups of whole tables.

A backup is a folder of Avro part files written by one Spark job at
``<backup_root>/<name>.avro``.  The Avro source ships with Spark as an
external module whose short name ``avro`` is not always registered, so the
source is named by its class, which works wherever the module is present.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from hireflow.functions.names import check_backup_name
from hireflow.sources.table_store import HadoopFiles

AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"
# Namespace of the backup records; each record is named after its table.
RECORD_NAMESPACE = "com.schema.data"


def folder_name(name: str) -> str:
    """The backup name with path wildcards (and ``%``) written as ``%`` and two hexadecimal digits."""
    return re.sub(r"[%*?{}\[\]^]", lambda m: f"%{ord(m[0]):02X}", check_backup_name(name))


def backup_path(backup_root: str, name: str) -> str:
    return f"{backup_root.rstrip('/')}/{folder_name(name)}.avro"


def write_avro_backup(df: DataFrame, backup_root: str, name: str, record_name: str) -> str:
    """Write ``df`` as the backup ``name``; an older backup of that name is replaced only on success.

    The new backup is written to a staging folder by one Spark job and then
    moved into place; a failed write leaves any older backup untouched.
    """
    spark = df.sparkSession
    final = backup_path(backup_root, name)
    files = HadoopFiles(spark)
    run = uuid.uuid4().hex[:12]
    root = backup_root.rstrip("/")
    staging = f"{root}/_staging/{folder_name(name)}-{run}"
    try:
        (
            df.write.format(AVRO_CLASS)
            .option("recordName", record_name)
            .option("recordNamespace", RECORD_NAMESPACE)
            .option("compression", "zstandard")
            .mode("errorifexists")
            .save(staging)
        )
    except Exception:
        files.delete_own(staging)
        raise
    if files.exists(final):
        kept = f"{root}/_replaced/{folder_name(name)}-{run}.avro"
        files.rename(final, kept)
        try:
            files.rename(staging, final)
        except Exception:
            files.rename(kept, final)
            raise
    else:
        files.rename(staging, final)
    return final


def read_avro_backup(spark: SparkSession, backup_root: str, name: str) -> DataFrame:
    """Read a backup with the schema stored in its files; fails if it is missing."""
    path = backup_path(backup_root, name)
    if not HadoopFiles(spark).exists(path):
        raise FileNotFoundError(f"no backup named {name!r} under {backup_root}")
    return spark.read.format(AVRO_CLASS).load(path)
