"""Merges, batches and declared-schema reads."""

import os
import tempfile

import pytest

from clickpath.plans import core
from clickpath.sources.schemas import IDENTITY_EXPORT, RAW_TABLES
from clickpath.sources.stored import merged, write_batch
from clickpath.sources.tables import MissingColumnError, TableLocations, read_table


def test_merge_inserts_replaces_deletes_and_can_run_again(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, "c")], "k long, v string")
    change = spark.createDataFrame([(2, "B"), (4, "d"), (4, "d")], "k long, v string")
    gone = spark.createDataFrame([(2,), (3,), (4,), (4,)], "k long")
    for _ in range(2):
        stored = merged(stored, change, ["k"], replace=gone)
        assert sorted(map(tuple, stored.collect())) == [(1, "a"), (2, "B"), (4, "d"), (4, "d")]
    assert sorted(r.v for r in merged(stored, change.filter("k = 2"), ["k"]).collect()) == ["B", "a", "d", "d"]
    assert merged(stored, change.limit(0), ["k"], replace=stored).count() == 0


def test_a_batch_that_runs_again_counts_once(spark, tmp_path):
    path = str(tmp_path / "t")
    for number, value in ((0, "a"), (1, "stopped"), (1, "b"), (0, "a")):
        write_batch(spark.createDataFrame([(value,)], "v string"), path, number)
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == ["a", "b"]


def test_catalog_tables_and_locations_feed_jobs_that_write(spark, small, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS tracking_tables")
    for name in RAW_TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").write.mode("overwrite").saveAsTable(f"tracking_tables.{name}")
    named = TableLocations.in_schema("tracking_tables")
    assert core.build_event_log(spark, named).count() == core.build_event_log(spark, small).count()


def test_remote_input_tag_is_the_same_in_every_working_folder(tmp_path, monkeypatch):
    before = core.input_tag("s3a://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert core.input_tag("s3a://bucket/tables") == before


def test_missing_column_is_rejected(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export.parquet")
    spark.createDataFrame([("usr_1", "x@y")], "id string, email string").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_table(spark, path, IDENTITY_EXPORT)


def test_extra_columns_ignored_and_types_declared(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export.parquet")
    spark.createDataFrame([("usr_1", "x@y", "dev", 5)], "id string, email string, anonymous_id string, extra int").write.parquet(path)
    assert read_table(spark, path, IDENTITY_EXPORT).columns == ["id", "email", "anonymous_id"]
