"""Lookups by key, overlapping sanctions, other policies and rooms, and the nightly run."""

import datetime as dt

import pytest

from builders import D, P1, P2, P3, report_fixture
from conftest import data_dir
from roomwise.functions import name_key
from roomwise.model import Policy, schema_of
from roomwise.operators import id_ranges, listings, lookups, reports
from roomwise.plans import jobs, planning
from roomwise.plans.admission import admit
from roomwise.plans.updates import apply_booking_updates
from roomwise.sources import load_tables, read_snapshot
from roomwise.sources.snapshot import manifest

TS = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def small(spark):
    return report_fixture(spark)


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_names_match_without_any_accents(spark):
    df = spark.createDataFrame([("Šala Ñandú ", "sala nandu"), ("Café", "CAFÉ")], "a STRING, b STRING")
    assert df.filter(name_key("a") != name_key("b")).count() == 0


def test_find_records_names_what_is_missing(spark, small):
    keys = [
        ("room", "NORTH ", "á"),
        ("room", "North", "Z"),
        ("room", None, "A"),
        ("slot", "", "2"),
        ("slot", "", "two"),
        ("participant", "", "1.000.000-1"),
        ("participant", "", "99999999"),
        ("participant", "", "12"),
    ]
    found = lookups.find_records(small, spark.createDataFrame(keys * 2, "kind STRING, building STRING, name STRING"))
    got = {(r["kind"], r["building"], r["name"]): r for r in found.collect()}
    assert [got[k]["outcome"] for k in keys] == [
        "found", "not_found", "not_found", "found", "not_found", "found", "not_found", "invalid",
    ]
    assert len(got) == found.count() == len(keys)
    assert (got[keys[0]]["capacity"], got[keys[3]]["start_time"], got[keys[5]]["first_name"]) == (4, "09:00:00", "Ana")


def test_overlapping_sanctions_are_merged(spark, small):
    data = [
        (P1, D(2024, 12, 30), D(2025, 2, 28)),  # caused by booking 1
        (P1, D(2025, 2, 28), D(2025, 3, 5)),
        (P1, D(2025, 3, 6), D(2025, 3, 7)),  # adjoins only
        (P2, D(2025, 1, 1), D(2025, 1, 9)),
        (P2, D(2025, 1, 2), D(2025, 1, 3)),
        (P2, D(2025, 1, 8), D(2025, 1, 10)),
        (P3, D(2025, 1, 8), D(2025, 1, 1)),  # ends before it starts
        (P3, D(2025, 1, 1), None),
    ]
    t = small.with_(sanction=spark.createDataFrame(data + data[:2], schema_of("sanction")))
    assert rows(lookups.sanction_overlap_report(t)) == {
        (P1, D(2024, 12, 30), D(2025, 3, 5), 2, 1, 1),
        (P2, D(2025, 1, 1), D(2025, 1, 10), 3, 0, 3),
    }


def test_published_reports_equal_the_single_ones(spark):
    source = data_dir("sf0.001")
    days = ("2025-11-01", "2025-11-30")
    got = rows(jobs.publish_reports(spark, source, *days, k=3))
    t = load_tables(spark, source)
    top = {("top_rooms", f"{r['building']} | {r['room']}", "bookings", float(r["bookings"])) for r in reports.top_rooms(t, *days, k=3).collect()}
    assert {r for r in got if r[0] == "top_rooms"} == top
    whole = reports.booking_effectiveness(t, *days).first().asDict()
    assert {r[2:] for r in got if r[0] == "booking_effectiveness"} == {(k, float(v)) for k, v in whole.items()}
    assert len({r[:3] for r in got}) == len(got)


def test_pages_equal_slices_of_the_listing(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    every = [tuple(r) for r in listings.list_bookings(t).collect()]
    assert [tuple(r) for r in listings.page_bookings(t, 100, 50).collect()] == every[100:150]
    assert [tuple(r) for r in listings.page_bookings(t, 120).collect()] == every[120:]


def requests(spark, *wanted):
    data = [(i + 1, TS, room, "North", D(2030, 2, 12), slot, who, None) for i, (room, slot, who) in enumerate(wanted)]
    return spark.createDataFrame(data, schema_of("booking_request"))


def test_other_policy_and_free_rooms(spark, small):
    extra = spark.createDataFrame([("C", "North", 2, "open"), ("D", "North", 9, "postgrad")], schema_of("room"))
    t = small.with_(
        room=small.room.union(extra),
        booking_request=requests(spark, ("A", 1, P1), ("B", 2, P1), ("A", 1, P2), ("B", 1, P3), ("A", 1, f"{P2},{P3}")),
    )
    other = Policy(daily_seconds=3600, daily_scope="all_open")
    decided = {r[0]: r[1:] for r in planning.admission_what_if(t, other).collect()}
    assert decided[1] == ("accepted", "accepted")
    assert decided[2] == ("accepted", "daily_limit")
    assert decided[3] == ("slot_taken", "slot_taken")
    suggested = rows(planning.suggest_rooms(t))
    assert (3, "North", "C") in suggested
    assert {r[0] for r in suggested} == {i for i, (now, _) in decided.items() if now == "slot_taken"}


def test_nightly_run_equals_both_jobs_and_resumes(spark, tmp_path):
    source = data_dir("sf0.001")
    t = load_tables(spark, source)
    updated = apply_booking_updates(t)
    want = admit(t.with_(booking=updated.booking, booking_member=updated.booking_member, sanction=updated.sanction))
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    assert rows(jobs.nightly_run(spark, source, target=first)) == rows(want.decisions)
    assert jobs.nightly_run(spark, source, previous=first, target=second).count() == 0
    for name in planning.STATE:
        assert rows(read_snapshot(spark, first, name)) == rows(read_snapshot(spark, second, name))


def test_nightly_run_writes_only_changed_months(spark, tmp_path):
    """Two nights equal both jobs over whole tables, and the second leaves other months' files alone."""
    t = load_tables(spark, data_dir("sf0.001"))
    late = t.booking.filter("day between '2025-10-01' and '2025-10-31'").select("booking_id")
    last = t.booking_update.join(late, "booking_id", "left_semi").select(t.booking_update.columns)
    asked = t.booking_request.filter("day between '2025-12-01' and '2025-12-31'")
    early = t.with_(
        booking_update=t.booking_update.join(last.select("seq"), "seq", "left_anti").select(last.columns),
        booking_request=t.booking_request.join(asked.select("request_id"), "request_id", "left_anti").select(asked.columns),
    )
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    planning.nightly_run(spark, early, target=first)
    decided = planning.nightly_run(spark, t, first, second)
    before = t.with_(
        booking_update=last, booking_request=asked, **{name: read_snapshot(spark, first, name) for name in planning.STATE}
    )
    updated = apply_booking_updates(before)
    want = admit(before.with_(**{name: getattr(updated, name) for name in planning.STATE}))
    assert rows(decided) == rows(want.decisions)
    assert rows(read_snapshot(spark, second, "booking")) == rows(updated.booking.union(want.bookings))
    assert rows(read_snapshot(spark, second, "booking_member")) == rows(updated.booking_member.unionByName(want.members))
    assert rows(read_snapshot(spark, second, "sanction")) == rows(updated.sanction)
    written = {e.month for e in manifest(spark, second, "booking") if e.month and e.path.startswith(second)}
    assert written == {202510, 202512}
    december = read_snapshot(spark, second, "booking", [202512])
    assert all("month=202512" in file for file in december.inputFiles())
    assert december.count() == read_snapshot(spark, second, "booking").filter("day >= '2025-12-01'").count()


def test_ids_kept_as_ranges(spark):
    ids = [1, 2, 3, 3, 7, 8, 15, 16, 17, 40]
    ranges = id_ranges.merge_ids(spark.createDataFrame([(i, i) for i in ids], "first long, last long"), 16)
    assert rows(ranges) == {(1, 3), (7, 8), (15, 15), (16, 17), (40, 40)}
    more = id_ranges.merge_ids(ranges.union(spark.createDataFrame([(i, i) for i in (4, 5, 6, 8)], ranges.schema)), 16)
    assert rows(more) == {(1, 8), (15, 15), (16, 17), (40, 40)}
    asked = spark.createDataFrame([(i,) for i in (0, 1, 5, 5, 9, 16, 18, 40, None)], "seq long")
    assert rows(id_ranges.ids_within(asked, more, 16)) == {(1,), (5,), (16,), (40,)}


def test_nightly_run_refuses_an_incomplete_snapshot(spark, tmp_path):
    t = load_tables(spark, data_dir("sf0.001"))
    t.booking.write.parquet(str(tmp_path / "half" / "booking"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.nightly_run(spark, data_dir("sf0.001"), previous=str(tmp_path / "half"))
