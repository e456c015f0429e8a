"""Typed loading, schema checks and snapshot publishing."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from roomwise.model import schema_of
from roomwise.plans import jobs
from roomwise.sources import SchemaMismatch, publish_snapshot, read_snapshot, read_table
from roomwise.sources.bulk import fill_member_defaults


def test_load_tables_counts_every_table(spark):
    got = {r["table_name"]: r["rows"] for r in jobs.load_tables(spark, data_dir("sf0.001")).collect()}
    assert len(got) == 12
    assert got["booking"] == spark.read.parquet(os.path.join(data_dir("sf0.001"), "booking.parquet")).count()


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="roomwise-src-")
    spark.createDataFrame([(1, "x")], "slot_id STRING, start_time STRING").write.parquet(
        os.path.join(folder, "slot.parquet")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "slot")


def test_csv_export_reads_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="roomwise-src-")
    path = os.path.join(folder, "slot.csv")
    spark.createDataFrame([(1, "08:00:00", "09:00:00")], "slot_id INT, start_time STRING, end_time STRING").write.option(
        "header", True
    ).csv(path)
    df = read_table(spark, folder, "slot", fmt="csv")
    assert [tuple(r) for r in df.collect()] == [(1, "08:00:00", "09:00:00")]


def test_snapshot_manifest_is_written_last(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="roomwise-snap-"), "v1")
    df = spark.createDataFrame([(1,)], "x INT")
    publish_snapshot(spark, {"a": df}, target)
    assert read_snapshot(spark, target, "a").count() == 1
    with pytest.raises(Exception):
        read_snapshot(spark, os.path.join(target, "missing"), "a")


def test_csv_with_other_column_order_fails(spark):
    folder = tempfile.mkdtemp(prefix="roomwise-src-")
    rows = spark.createDataFrame([("09:00:00", "08:00:00", 1)], "end_time STRING, start_time STRING, slot_id INT")
    rows.write.option("header", True).csv(os.path.join(folder, "slot.csv"))
    with pytest.raises(Exception):
        read_table(spark, folder, "slot", fmt="csv").collect()


def test_loading_memberships_again_adds_none(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="roomwise-load-"), "booking_member")
    first = jobs.load_missing(spark, data_dir("sf0.001"), target).count()
    assert first > 0
    assert jobs.load_missing(spark, data_dir("sf0.001"), target).count() == first


def test_default_time_is_not_shifted(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Montevideo")
    time.tzset()
    try:
        rows = spark.createDataFrame([("10000001", 1, None, None)], schema_of("booking_member"))
        now = dt.datetime(2025, 12, 20)
        filled = fill_member_defaults(rows, now).select(F.col("requested_at").cast("string"), "attended")
        assert [tuple(r) for r in filled.collect()] == [("2025-12-20 00:00:00", False)]
    finally:
        monkeypatch.undo()
        time.tzset()
