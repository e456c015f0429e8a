"""Streaming jobs end with the batch jobs' results and resume without repeats."""

import datetime as dt
import os
import tempfile

import oracle
from builders import P1, P2, D, report_fixture
from conftest import data_dir
from roomwise.model import schema_of
from roomwise.plans import jobs
from roomwise.streaming import admit_bookings_stream, booking_updates_stream


def test_admission_stream_equals_batch_and_resumes(spark):
    folder = data_dir("sf0.001")
    state = os.path.join(tempfile.mkdtemp(prefix="roomwise-stream-"), "admit")
    batch = sorted(oracle.spark_rows(jobs.admit_bookings(spark, folder)))
    first = sorted(oracle.spark_rows(admit_bookings_stream(spark, folder, state)))
    again = sorted(oracle.spark_rows(admit_bookings_stream(spark, folder, state)))
    assert first == batch
    assert again == batch
    published = os.listdir(os.path.join(state, "published"))
    assert len([p for p in published if p.startswith("v=")]) == 1


def test_update_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    state = os.path.join(tempfile.mkdtemp(prefix="roomwise-stream-"), "updates")
    batch = sorted(oracle.spark_rows(jobs.apply_booking_updates(spark, folder)))
    streamed = sorted(oracle.spark_rows(booking_updates_stream(spark, folder, state)))
    assert streamed == batch


def test_late_updates_withdraw_sanctions(spark):
    """Two arrivals in a folder of part files; the later one has the earlier update."""
    source, sent = tempfile.mkdtemp(prefix="roomwise-feed-"), dt.datetime(2024, 1, 1)
    t = report_fixture(spark).with_(
        booking=spark.createDataFrame([(1, "A", "North", D(2030, 1, 11), 1, "active")], schema_of("booking")),
        booking_member=spark.createDataFrame([(P1, 1, sent, None), (P2, 1, sent, None)], schema_of("booking_member")),
    )
    for name in ("slot", "room", "participant", "sanction", "booking", "booking_member"):
        getattr(t, name).write.parquet(os.path.join(source, f"{name}.parquet"))
    state = os.path.join(source, "state")
    stored = t.sanction.count()
    # Missed bookings sanction both members, unless an earlier sheet has settled that nobody came.
    arrivals = [(5, 1, "status", "no_show", None, None, sent), (2, 1, "attendance", None, [], False, sent)]
    for row, new in zip(arrivals, (2, 0), strict=True):
        feed = spark.createDataFrame([row], schema_of("booking_update"))
        feed.write.mode("append").parquet(os.path.join(source, "booking_update.parquet"))
        streamed = oracle.spark_rows(booking_updates_stream(spark, source, state))
        assert streamed == oracle.spark_rows(jobs.apply_booking_updates(spark, source))
        latest = spark.read.json(os.path.join(state, "latest")).first()["version"]
        sanctions = spark.read.parquet(os.path.join(state, "published", f"v={latest}", "sanction"))
        assert sanctions.count() == stored + new
