"""Build small :class:`Tables` bundles from literal rows for tests."""

from __future__ import annotations

import datetime as dt

from roomwise.model import TABLE_NAMES, Tables, schema_of

D = dt.date


def hourly_slots(n: int = 15):
    return [(i, f"{7 + i:02d}:00:00", f"{8 + i:02d}:00:00") for i in range(1, n + 1)]


def tables(spark, **rows) -> Tables:
    frames = {}
    for name in TABLE_NAMES:
        data = rows.get(name, [])
        frames[name] = spark.createDataFrame(data, schema_of(name))
    return Tables(**frames)


P1, P2, P3, P4 = "10000001", "10000002", "10000003", "10000004"


def report_fixture(spark) -> Tables:
    """Small model where look-alike reports give different answers.

    The people, rooms and programs are made up for the tests.
    """
    ts = dt.datetime(2024, 12, 1)
    return tables(
        spark,
        faculty=[(1, "Eng"), (2, "Biz")],
        program=[("CS", 1, "degree"), ("Data", 1, "degree"), ("MBA", 2, "postgrad")],
        building=[("North", "1 North St", "N"), ("South", "2 South St", "S")],
        room=[("A", "North", 4, "open"), ("B", "North", 2, "open"), ("A", "South", 6, "postgrad")],
        slot=hourly_slots(),
        participant=[
            (P1, "Ana", "Uno", "p1@example.org", "student", False),
            (P2, "Bea", "Dos", "p2@example.org", "student", False),
            (P3, "Ciro", "Tres", "p3@example.org", "teacher", False),
            (P4, "Dora", "Cuatro", "p4@example.org", "postgrad", False),
        ],
        enrollment=[
            (1, P1, "CS", "student"),
            (2, P1, "Data", "student"),
            (3, P2, "CS", "student"),
            (4, P3, "MBA", "teacher"),
        ],
        sanction=[(P1, D(2024, 10, 1), D(2024, 10, 10)), (P2, D(2024, 12, 31), D(2025, 2, 28))],
        booking=[
            (1, "A", "North", D(2024, 12, 30), 1, "completed"),
            (2, "A", "North", D(2024, 12, 31), 1, "no_show"),
            (3, "A", "North", D(2025, 1, 2), 2, "active"),
            (4, "B", "North", D(2025, 1, 2), 1, "cancelled"),
            (5, "A", "South", D(2025, 1, 3), 3, "completed"),
        ],
        booking_member=[
            (P1, 1, ts, True),
            (P2, 1, ts, True),
            (P2, 2, ts, False),
            (P1, 4, ts, False),
            (P3, 5, ts, False),
            (P4, 5, ts, True),
        ],
        booking_request=[],
        booking_update=[],
    )
