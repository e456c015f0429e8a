"""Reports over a five-booking model built so that look-alike reports disagree."""

import datetime as dt

import pytest

from builders import report_fixture
from roomwise.operators import analytics, listings, reports


@pytest.fixture(scope="module")
def t(spark):
    return report_fixture(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_avg_members_counts_empty_bookings_as_zero(t):
    assert rows(reports.avg_members_per_room(t)) == [("South", "A", 2.0), ("North", "A", 1.0)]


def test_avg_party_size_skips_empty_bookings(t):
    got = sorted(rows(analytics.avg_party_size(t)))
    assert got == [("A", "North", 1.5), ("A", "South", 2.0), ("B", "North", 1.0)]


def test_bookings_by_program_counts_distinct_bookings(t):
    assert rows(reports.bookings_by_program(t)) == [("Eng", "CS", 2), ("Biz", "MBA", 1), ("Eng", "Data", 1)]


def test_attendance_by_role_is_booking_level(t):
    assert rows(reports.attendance_by_role(t)) == [
        ("student", "degree", 3, 1, 1, 1),
        ("teacher", "postgrad", 1, 0, 0, 0),
    ]


def test_usage_by_role_keeps_fan_out(t):
    assert rows(reports.usage_by_role(t)) == [("student", "degree", 4), ("teacher", "postgrad", 1)]


def test_attendances_by_role_is_person_level(t):
    got = sorted(rows(analytics.attendances_by_role(t)))
    assert got == [("student", "degree", 3, 3), ("teacher", "postgrad", 1, 0)]


def test_sanctions_by_role_window_is_containment(t):
    assert rows(reports.sanctions_by_role(t)) == [("student", "degree", 3)]
    assert rows(reports.sanctions_by_role(t, date_to="2025-01-31")) == [("student", "degree", 2)]


def test_booking_effectiveness(t):
    assert rows(reports.booking_effectiveness(t)) == [(5, 2, 1, 1, 40.0, 20.0, 20.0)]


def test_booking_effectiveness_empty_range_gives_zeros(t):
    assert rows(reports.booking_effectiveness(t, date_from="2030-01-01")) == [(0, 0, 0, 0, 0.0, 0.0, 0.0)]


def test_effectiveness_long_has_three_rows(t):
    got = sorted(rows(reports.effectiveness_long(t, date_from="2030-01-01")))
    assert got == [("cancelled", 0, 0.0), ("completed", 0, 0.0), ("no_show", 0, 0.0)]


def test_building_share(t):
    assert rows(reports.building_share(t)) == [("North", 3, 75.0), ("South", 1, 25.0)]


def test_seat_occupancy_counts_capacity_once_per_booking(t):
    assert sorted(rows(analytics.seat_occupancy(t))) == [("North", 14.29), ("South", 16.67)]


def test_list_bookings_shows_null_members_for_empty_booking(t):
    got = {r["booking_id"]: r["members"] for r in listings.list_bookings(t).collect()}
    assert got[3] is None
    assert got[1] == "10000001,10000002"


def test_date_range_is_inclusive(t):
    got = rows(reports.top_rooms(t, date_from="2024-12-31", date_to="2025-01-02"))
    assert got == [("North", "A", 2)]


def test_availability_shows_cancelled_slot_as_free(t, spark):
    room_days = spark.createDataFrame(
        [("b ", "north", dt.date(2025, 1, 2)), ("Z", "North", dt.date(2025, 1, 2))],
        "room STRING, building STRING, day DATE",
    )
    grid, rejects = listings.availability(t, room_days)
    cells = {r["slot_id"]: (r["reserved"], r["status"]) for r in grid.collect()}
    assert len(cells) == 15
    assert cells[1] == (False, "cancelled")
    assert cells[2] == (False, None)
    assert [r["room"] for r in rejects.collect()] == ["Z"]


def test_top_k_must_be_in_range(t):
    with pytest.raises(ValueError):
        reports.top_rooms(t, k=0)
