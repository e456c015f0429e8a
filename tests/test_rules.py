"""Rule scenarios: admission limits, eligibility, capacity, sanctions, attendance."""

import datetime as dt

import pytest

from builders import D, P1, P2, P3, P4, report_fixture
from roomwise.functions import clean_id
from roomwise.model import schema_of
from roomwise.operators import  reports
from roomwise.plans import updates
from roomwise.plans.admission import admit

TS = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def base(spark):
    t = report_fixture(spark)
    empty = spark.createDataFrame([], schema_of("booking"))
    return t.with_(
        booking=empty,
        booking_member=spark.createDataFrame([], schema_of("booking_member")),
        sanction=spark.createDataFrame([], schema_of("sanction")),
    )


def decide(spark, t, reqs):
    """Admit requests given as (room, building, day, slot_id, members_text[, status])."""
    rows = [
        (i + 1, TS, r[0], r[1], r[2], r[3], r[4], r[5] if len(r) > 5 else None)
        for i, r in enumerate(reqs)
    ]
    batch = spark.createDataFrame(rows, schema_of("booking_request"))
    res = admit(t.with_(booking_request=batch))
    got = {r["request_id"]: r["decision"] for r in res.decisions.collect()}
    return [got[i + 1] for i in range(len(reqs))]


def test_daily_limit_is_per_room(spark, base):
    day = D(2030, 2, 12)
    same = [("A", "North", day, s, P1) for s in (1, 2, 3)]
    assert decide(spark, base, same) == ["accepted", "accepted", "daily_limit"]
    other = same[:2] + [("B", "North", day, 3, P1)]
    assert decide(spark, base, other) == ["accepted", "accepted", "accepted"]


def test_weekly_limit(spark, base):
    days = [D(2030, 2, 12), D(2030, 2, 13), D(2030, 2, 14), D(2030, 2, 15)]
    reqs = [("A", "North", d, 1, P3) for d in days]
    assert decide(spark, base, reqs) == ["accepted"] * 3 + ["weekly_limit"]


def test_weekly_limit_spans_new_year(spark, base):
    days = [D(2024, 12, 30), D(2024, 12, 31), D(2025, 1, 1), D(2025, 1, 2)]
    reqs = [("A", "North", d, 1, P2) for d in days]
    assert decide(spark, base, reqs) == ["accepted"] * 3 + ["weekly_limit"]


def test_eligibility_for_postgrad_room(spark, base):
    reqs = [("A", "South", D(2030, 2, 12), 1, P1), ("A", "South", D(2030, 2, 12), 2, P3)]
    assert decide(spark, base, reqs) == ["not_eligible", "accepted"]


def test_capacity(spark, base):
    reqs = [
        ("B", "North", D(2030, 2, 12), 1, f"{P1},{P2},{P4}"),
        ("B", "North", D(2030, 2, 12), 2, f"{P1},{P2}"),
    ]
    assert decide(spark, base, reqs) == ["over_capacity", "accepted"]


def test_restricted_rooms_have_no_limits(spark, base):
    week = [D(2030, 2, 11), D(2030, 2, 12), D(2030, 2, 13), D(2030, 2, 14)]
    reqs = [("A", "South", week[0], s, P3) for s in (1, 2, 3)]
    reqs += [("A", "South", d, 5, P3) for d in week[1:]]
    assert decide(spark, base, reqs) == ["accepted"] * 6


def test_sanction_covers_both_ends(spark, base):
    t = base.with_(sanction=spark.createDataFrame([(P1, D(2030, 3, 1), D(2030, 5, 1))], schema_of("sanction")))
    reqs = [("A", "North", d, 1, P1) for d in (D(2030, 3, 1), D(2030, 5, 1), D(2030, 5, 2))]
    assert decide(spark, t, reqs) == ["sanctioned", "sanctioned", "accepted"]


def test_cancelled_booking_still_holds_the_slot(spark, base):
    t = base.with_(
        booking=spark.createDataFrame([(9, "A", "North", D(2030, 2, 12), 1, "cancelled")], schema_of("booking"))
    )
    assert decide(spark, t, [("a ", "NORTH", D(2030, 2, 12), 1, P1)]) == ["slot_taken"]


def test_rejected_request_frees_its_slot(spark, base):
    day = D(2030, 2, 12)
    reqs = [
        ("A", "North", day, 1, P1),
        ("A", "North", day, 2, P1),
        ("B", "North", day, 3, P1),
        ("A", "North", day, 3, P1),
        ("A", "North", day, 3, P2),
    ]
    assert decide(spark, base, reqs) == ["accepted", "accepted", "accepted", "daily_limit", "accepted"]


def test_reason_precedence(spark, base):
    day = D(2030, 2, 12)
    reqs = [
        ("A", "North", day, 1, "12,abc"),
        ("Nowhere", "North", day, 1, P1),
        ("A", "North", day, 99, P1),
        ("A", "North", day, 1, P1, "pending"),
        ("A", "North", day, 1, "99999999"),
        ("A", "North", day, 1, f"{P1}, {P1}"),
        ("A", "North", day, 1, f" {P1}\t", " Cancelled "),
    ]
    assert decide(spark, base, reqs) == [
        "invalid_members",
        "room_not_found",
        "slot_not_found",
        "invalid_status",
        "member_not_found",
        "duplicate_member",
        "accepted",
    ]


def sheet_rows(rows):
    return [(seq, b, kind, st, present, flag, TS) for seq, b, kind, st, present, flag in rows]


def test_nobody_attends_then_sanctioned(spark, base):
    t = base.with_(
        booking=spark.createDataFrame([(1, "A", "North", D(2030, 1, 11), 1, "active")], schema_of("booking")),
        booking_member=spark.createDataFrame([(P1, 1, TS, False)], schema_of("booking_member")),
        booking_update=spark.createDataFrame(
            sheet_rows([(1, 1, "attendance", None, [], None)]), schema_of("booking_update")
        ),
    )
    res = updates.record_attendance(t)
    assert [tuple(r) for r in res.result.collect()] == [(1, "no_show", 0)]
    added = [tuple(r) for r in res.new_sanctions.collect()]
    assert added == [(P1, D(2030, 1, 11), D(2030, 3, 11))]
    after = t.with_(sanction=res.sanction, booking=res.booking)
    assert decide(spark, after, [("A", "North", D(2030, 1, 12), 2, P1)]) == ["sanctioned"]


def test_one_of_two_attends(spark, base):
    t = base.with_(
        booking=spark.createDataFrame([(1, "A", "North", D(2030, 1, 11), 1, "active")], schema_of("booking")),
        booking_member=spark.createDataFrame([(P1, 1, TS, None), (P2, 1, TS, None)], schema_of("booking_member")),
        booking_update=spark.createDataFrame(
            sheet_rows([(1, 1, "attendance", None, [f" {P1} "], True)]), schema_of("booking_update")
        ),
    )
    res = updates.record_attendance(t)
    assert [tuple(r) for r in res.result.collect()] == [(1, "completed", 1)]
    assert [r["person_id"] for r in res.new_sanctions.collect()] == [P2]
    flags = {r["person_id"]: r["attended"] for r in res.booking_member.collect()}
    assert flags == {P1: True, P2: False}


def test_sanction_end_clamps_to_month_end_and_rerun_adds_nothing(spark, base):
    t = base.with_(
        booking=spark.createDataFrame([(1, "A", "North", D(2025, 12, 31), 1, "active")], schema_of("booking")),
        booking_member=spark.createDataFrame([(P1, 1, TS, None)], schema_of("booking_member")),
        booking_update=spark.createDataFrame(
            sheet_rows([(1, 1, "attendance", None, [], None)]), schema_of("booking_update")
        ),
    )
    first = updates.derive_sanctions(t)
    assert [tuple(r) for r in first.collect()] == [(P1, D(2025, 12, 31), D(2026, 2, 28))]
    again = updates.derive_sanctions(t.with_(sanction=t.sanction.unionByName(first)))
    assert again.count() == 0


def test_move_into_no_show_sanctions_all_members(spark, base):
    t = base.with_(
        booking=spark.createDataFrame(
            [(1, "A", "North", D(2030, 1, 11), 1, "active"), (2, "B", "North", D(2030, 1, 11), 1, "active")],
            schema_of("booking"),
        ),
        booking_member=spark.createDataFrame([(P1, 1, TS, True), (P2, 1, TS, True)], schema_of("booking_member")),
        booking_update=spark.createDataFrame(
            sheet_rows(
                [
                    (1, 1, "status", " NO_SHOW ", None, None),
                    (2, 2, "status", "no_show", None, None),
                    (3, 2, "status", "canceled", None, None),
                    (4, 1, "status", "completed", None, None),
                ]
            ),
            schema_of("booking_update"),
        ),
    )
    res = updates.change_status(t)
    assert [tuple(r) for r in res.result.collect()] == [(1, "active", "completed")]
    assert sorted(r["person_id"] for r in res.new_sanctions.collect()) == [P1, P2]
    reasons = sorted((r["seq"], r["reason"]) for r in res.rejects.collect())
    assert reasons == [(2, "no_members"), (3, "invalid_status")]


def test_effectiveness_percentages(spark, base):
    statuses = ["completed"] * 5 + ["cancelled"] * 2 + ["no_show"]
    b = [(i, "A", "North", D(2030, 1, i + 1), 1, s) for i, s in enumerate(statuses, start=1)]
    t = base.with_(booking=spark.createDataFrame(b, schema_of("booking")))
    assert [tuple(r) for r in reports.booking_effectiveness(t).collect()] == [(8, 5, 2, 1, 62.5, 25.0, 12.5)]


def test_clean_id(spark):
    df = spark.createDataFrame([("1.234.567-8",), ("1234567",), ("123456",), (None,)], "raw STRING")
    assert [r[0] for r in df.select(clean_id("raw")).collect()] == ["12345678", "1234567", None, None]
