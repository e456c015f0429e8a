"""The distributed admission job agrees with a one-at-a-time model."""

import datetime as dt
import os

import duckdb
import pytest

import sequential_admission as seq
from builders import D, hourly_slots, tables
from conftest import data_dir
from roomwise.plans import admission
from roomwise.plans.admission import admit
from roomwise.sources import load_tables

TABLES = ["room", "slot", "participant", "program", "enrollment", "sanction", "booking",
          "booking_member", "booking_request"]


def python_rows(folder):
    con = duckdb.connect()
    out = {}
    for name in TABLES:
        cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        cols = [d[0] for d in cur.description]
        out[name] = [dict(zip(cols, r)) for r in cur.fetchall()]
    return out


@pytest.mark.parametrize("sf,span", [("sf0.001", 1 << 20), ("sf0.001", 97), ("odd", 1 << 20)])
def test_matches_sequential_model(spark, sf, span):
    """A small span splits every key's running sums into many request-id chunks."""
    folder = data_dir(sf)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    res = admit(load_tables(spark, folder), span=span)
    got = {r["request_id"]: (r["decision"], r["booking_id"]) for r in res.decisions.collect()}
    want = seq.admit(python_rows(folder))
    assert got == want
    assert res.undecided[-1] == 0
    accepted = sum(1 for d, _ in want.values() if d == "accepted")
    assert res.bookings.count() == accepted
    assert res.rejects.count() == len(want) - accepted


def test_chain_of_requests_takes_few_passes(spark):
    """Fifty requests that each hang on the one before: made up so that no pass alone can settle them.

    Two friends ask for one slot each time, and every second request would break the quota of a
    person who is in the one before.
    """
    monday, people = D(2025, 11, 3), [f"{10000000 + i}" for i in range(60)]
    t = tables(
        spark,
        building=[("North", "1 North St", "N")],
        room=[(f"R{i}", "North", 4, "open") for i in range(60)],
        slot=hourly_slots(),
        participant=[(p, "Ana", "Uno", f"{p}@example.org", "student", False) for p in people],
        booking=[(i, f"R{i}", "North", monday, 1, "active") for i in range(2)]
        + [(100 + 2 * i + k, f"R{i}", "North", monday + dt.timedelta(1), 2 + k, "active") for i in range(50) for k in range(2)],
        booking_member=[(people[i], 100 + 2 * i + k, None, False) for i in range(50) for k in range(2)],
        booking_request=[
            (i, dt.datetime(2025, 10, 1), f"R{i}", "North", monday + dt.timedelta(2), 5, f"{people[i]},{people[i + 1]}", None)
            for i in range(49)
        ],
    )
    found = admit(t)
    want = ["accepted" if i % 2 == 0 else "weekly_limit" for i in range(49)]
    assert [r["decision"] for r in found.decisions.orderBy("request_id").collect()] == want
    assert found.rounds <= 4


def test_groups_too_large_for_a_task_are_left_to_passes(spark, monkeypatch):
    monkeypatch.setattr(admission, "GROUP_EVENTS", 0)
    folder = data_dir("sf0.001")
    found = {r["request_id"]: r["decision"] for r in admit(load_tables(spark, folder)).decisions.collect()}
    assert found == {i: d for i, (d, _) in seq.admit(python_rows(folder)).items()}


def test_running_sums_shuffle_numbers_instead_of_names(spark, monkeypatch):
    sums, kinds = admission.prefix_sums, set()

    def watched(df, keys, *rest):
        kinds.update(df.schema[k].dataType.typeName() for k in keys)
        return sums(df, keys, *rest)

    monkeypatch.setattr(admission, "prefix_sums", watched)
    admit(load_tables(spark, data_dir("sf0.001")))
    assert kinds and "string" not in kinds


def test_members_far_from_their_limits_are_left_out_of_running_sums(spark, monkeypatch):
    """Two people ask once each; a third asks four times in one week, which breaks the quota."""
    sums, counted = admission.prefix_sums, []

    def watched(df, keys, *rest):
        if "person" in keys:
            counted.append({r["person"] for r in df.select("person").distinct().collect()})
        return sums(df, keys, *rest)

    monkeypatch.setattr(admission, "prefix_sums", watched)
    monday, people = D(2025, 11, 3), ["10000001", "10000002", "10000003"]
    asked = [people[0], people[1], *[people[2]] * 4]
    t = tables(
        spark,
        building=[("North", "1 North St", "N")],
        room=[(f"R{i}", "North", 4, "open") for i in range(6)],
        slot=hourly_slots(),
        participant=[(p, "Ana", "Uno", f"{p}@example.org", "student", False) for p in people],
        booking_request=[
            (i, dt.datetime(2025, 10, 1), f"R{i}", "North", monday + dt.timedelta(i % 5), 5, who, None)
            for i, who in enumerate(asked)
        ],
    )
    found = {r["request_id"]: r["decision"] for r in admit(t).decisions.collect()}
    assert found == {**dict.fromkeys(range(5), "accepted"), 5: "weekly_limit"}
    assert set().union(*counted) == {110000003}
