"""The update job agrees with a one-update-at-a-time model, and reruns change nothing."""

import os

import pytest

import sequential_updates as seq
from conftest import data_dir
from roomwise.plans.updates import apply_booking_updates
from roomwise.sources import load_tables

TABLES = ["booking", "booking_member", "sanction", "booking_update"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sequential_model(spark, sf):
    folder = data_dir(sf)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    res = apply_booking_updates(load_tables(spark, folder))
    got = {r["booking_id"]: (r["status"], r["attendees"], r["new_sanctions"]) for r in res.result.collect()}
    import duckdb

    con = duckdb.connect()
    rows = {}
    for name in TABLES:
        cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        cols = [d[0] for d in cur.description]
        rows[name] = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert got == seq.apply(rows)


def test_rerun_adds_no_sanctions(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    first = apply_booking_updates(t)
    again = apply_booking_updates(
        t.with_(booking=first.booking, booking_member=first.booking_member, sanction=first.sanction)
    )
    assert first.new_sanctions.count() > 0
    assert again.new_sanctions.count() == 0
    before = {tuple(r) for r in first.result.select("booking_id", "status").collect()}
    after = {tuple(r) for r in again.result.select("booking_id", "status").collect()}
    assert before == after


