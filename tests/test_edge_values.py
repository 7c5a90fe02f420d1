"""Values at the edge of what the parsers, the table store and the backups accept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hireflow.functions.csv_line import strip_cr
from hireflow.functions.hire_time import hire_instant
from hireflow.plans import replay
from hireflow.sources.avro import read_avro_backup, write_avro_backup
from hireflow.sources.table_store import TableStore


def test_line_ends_after_a_time_or_a_line(spark):
    # Made-up text with stray line ends.
    df = spark.createDataFrame([("2021-01-01T09:00:00Z",), ("2021-01-01T09:00:00Z\n",)], "t string")
    assert [r[0] is None for r in df.select(hire_instant("t")).collect()] == [False, True]
    lines = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "line string")
    assert [r[0] for r in lines.select(strip_cr(F.col("line"))).collect()] == ["a\r", "a", "a"]


def test_backup_names_with_wildcards_read_their_own_rows(spark, tmp_path):
    names = ["m1", "m2", "m*", "m?", "m%2A", "{m1,m2}", "[m]1"]
    for k, name in enumerate(names):
        write_avro_backup(spark.range(k, k + 1), str(tmp_path), name, "ids")
    for k, name in enumerate(names):
        assert [r.id for r in read_avro_backup(spark, str(tmp_path), name).collect()] == [k]
    write_avro_backup(spark.range(50, 52), str(tmp_path), "m*", "ids")
    assert read_avro_backup(spark, str(tmp_path), "m*").count() == 2


def test_append_takes_the_tables_types(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.create("t", spark.sql("SELECT 1 AS id, 'a' AS name"))
    store.append("t", spark.sql("SELECT 'b' AS name, CAST(2 AS LONG) AS id"))
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "a"), (2, "b")]
    with pytest.raises(Exception, match="(?i)overflow"):
        store.append("t", spark.sql("SELECT CAST(5000000000 AS LONG) AS id, 'c' AS name"))
    assert store.read("t").count() == 2


def test_each_call_judges_its_upload_by_itself(spark, small_dir):
    requests = spark.read.parquet(f"{small_dir}/requests.parquet")
    uploads = spark.read.parquet(f"{small_dir}/uploads.parquet")
    # Made-up upload: its line fits departments, not hires.
    line = {**uploads.first().asDict(), "upload_id": -1, "file_name": "a.csv", "line": "7,Made Up"}
    row = spark.createDataFrame([tuple(line[c] for c in uploads.columns)], uploads.schema)
    call = requests.where("route = 'append'").limit(1).collect()[0].asDict()
    calls = [{**call, "request_id": k, "upload_id": -1, "table_arg": t} for k, t in ((1, "departments"), (2, "hired_employees"))]
    got = replay.appended_rows(spark.createDataFrame([tuple(c[f] for f in requests.columns) for c in calls], requests.schema), row)
    assert [(r.table_name, r.id, r.label) for r in got.collect()] == [("departments", 7, "Made Up")]
