"""Live reports over bookings, with an optional inclusive date range on ``booking.day``.

Occupying bookings are those with status active (or null), completed or no_show.
Every report aggregates before it joins a dimension, so only one row per group
crosses a join, and fixed catalogues (slot, program, faculty) are broadcast.
Each report has a reference SQL text (DuckDB dialect, default parameters) that
the tests run over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roomwise.functions import half_up, status_or_active
from roomwise.model import Tables
from roomwise.operators.common import bookings_in, enrollment_levels, members


def _check_k(k: int) -> int:
    if not 1 <= int(k) <= 100:
        raise ValueError("k must be between 1 and 100")
    return int(k)


def top_slots(t: Tables, date_from=None, date_to=None, k: int = 10) -> DataFrame:
    """Most used time slots: occupying bookings per slot, top k."""
    k = _check_k(k)
    counts = bookings_in(t, date_from, date_to, True).groupBy("slot_id").agg(
        F.count("*").alias("bookings")
    )
    return (
        counts.join(F.broadcast(t.slot), "slot_id")
        .select("slot_id", "start_time", "end_time", "bookings")
        .orderBy(F.desc("bookings"), "slot_id")
        .limit(k)
    )


TOP_SLOTS_SQL = """
SELECT s.slot_id, s.start_time, s.end_time, count(*)::BIGINT AS bookings
FROM booking b JOIN slot s ON s.slot_id = b.slot_id
WHERE coalesce(b.status, 'active') IN ('active', 'completed', 'no_show')
GROUP BY s.slot_id, s.start_time, s.end_time
ORDER BY bookings DESC, s.slot_id
LIMIT 10
"""


def avg_members_per_room(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Average party size per room over occupying bookings; empty bookings count as zero."""
    per_booking = members(t).groupBy("booking_id").agg(F.count("*").alias("n"))
    b = bookings_in(t, date_from, date_to, True).select("booking_id", "building", "room")
    return (
        b.join(per_booking, "booking_id", "left")
        .groupBy("building", "room")
        .agg(F.sum(F.coalesce("n", F.lit(0))).alias("s"), F.count("*").alias("c"))
        .select("building", "room", half_up(F.col("s"), F.col("c"), 1, 2).alias("avg_members"))
        .orderBy(F.desc("avg_members"), "building", "room")
    )


AVG_MEMBERS_PER_ROOM_SQL = """
WITH m AS (SELECT booking_id, count(DISTINCT person_id) AS n FROM booking_member GROUP BY 1),
per AS (
  SELECT b.building, b.room, sum(coalesce(m.n, 0))::BIGINT AS s, count(*)::BIGINT AS c
  FROM booking b LEFT JOIN m ON m.booking_id = b.booking_id
  WHERE coalesce(b.status, 'active') IN ('active', 'completed', 'no_show')
  GROUP BY 1, 2)
SELECT building, room, ((200 * s + c) // (2 * c)) / 100.0 AS avg_members
FROM per ORDER BY avg_members DESC, building, room
"""


def bookings_by_program(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Distinct occupying bookings per faculty and program of their members."""
    b = bookings_in(t, date_from, date_to, True).select("booking_id")
    m = t.booking_member.select("booking_id", "person_id").join(b, "booking_id", "left_semi")
    pairs = m.join(t.enrollment.select("person_id", "program"), "person_id").select(
        "booking_id", "program"
    ).distinct()
    prog = F.broadcast(
        t.program.join(F.broadcast(t.faculty), "faculty_id").select("program", "faculty")
    )
    return (
        pairs.groupBy("program")
        .agg(F.count("*").alias("bookings"))
        .join(prog, "program")
        .groupBy("faculty", "program")
        .agg(F.sum("bookings").cast("long").alias("bookings"))
        .orderBy(F.desc("bookings"), "faculty", "program")
    )


BOOKINGS_BY_PROGRAM_SQL = """
SELECT f.faculty, p.program, count(DISTINCT b.booking_id)::BIGINT AS bookings
FROM booking b
JOIN booking_member bm ON bm.booking_id = b.booking_id
JOIN enrollment e ON e.person_id = bm.person_id
JOIN program p ON p.program = e.program
JOIN faculty f ON f.faculty_id = p.faculty_id
WHERE coalesce(b.status, 'active') IN ('active', 'completed', 'no_show')
GROUP BY 1, 2 ORDER BY bookings DESC, f.faculty, p.program
"""


def attendance_by_role(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Booking-level attendance, no-show and cancellation counts per role and level."""
    b = bookings_in(t, date_from, date_to).select(
        "booking_id", status_or_active("status").alias("status")
    )
    m = members(t).select(
        "booking_id", "person_id", F.coalesce("attended", F.lit(False)).alias("attended")
    )
    groups = (
        m.join(b, "booking_id")
        .join(enrollment_levels(t), "person_id")
        .groupBy("booking_id", "role", "level")
        .agg(F.bool_or("attended").alias("attended"), F.first("status").alias("status"))
    )
    return (
        groups.groupBy("role", "level")
        .agg(
            F.count("*").alias("bookings"),
            F.count_if("attended").alias("with_attendance"),
            F.count_if(F.col("status") == "no_show").alias("no_shows"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        )
        .orderBy(F.desc("bookings"), "role", "level")
    )


ATTENDANCE_BY_ROLE_SQL = """
WITH g AS (
  SELECT b.booking_id, e.role, p.level,
         bool_or(coalesce(bm.attended, false)) AS att,
         any_value(coalesce(b.status, 'active')) AS status
  FROM booking b
  JOIN booking_member bm ON bm.booking_id = b.booking_id
  JOIN enrollment e ON e.person_id = bm.person_id
  JOIN program p ON p.program = e.program
  GROUP BY 1, 2, 3)
SELECT role, level, count(*)::BIGINT AS bookings,
       count(*) FILTER (WHERE att)::BIGINT AS with_attendance,
       count(*) FILTER (WHERE status = 'no_show')::BIGINT AS no_shows,
       count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled
FROM g GROUP BY 1, 2 ORDER BY bookings DESC, role, level
"""


def _sanctions_per_role(sanctions: DataFrame, t: Tables) -> DataFrame:
    # Count per person first: the join then carries one row per person.
    per_person = sanctions.groupBy("person_id").agg(F.count("*").alias("n"))
    return (
        per_person.join(enrollment_levels(t), "person_id")
        .groupBy("role", "level")
        .agg(F.sum("n").cast("long").alias("sanctions"))
    )


def sanctions_by_role(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Sanction x enrollment counts per role and level; the window is containment."""
    s = t.sanction
    if date_from is not None:
        s = s.filter(F.col("start_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        to = F.lit(date_to).cast("date")
        s = s.filter((F.col("start_date") <= to) & (F.col("end_date") <= to))
    return _sanctions_per_role(s, t).orderBy(F.desc("sanctions"), "role", "level")


SANCTIONS_BY_ROLE_SQL = """
SELECT e.role, p.level, count(*)::BIGINT AS sanctions
FROM sanction s JOIN enrollment e ON e.person_id = s.person_id
JOIN program p ON p.program = e.program
GROUP BY 1, 2 ORDER BY sanctions DESC, role, level
"""


def _effectiveness_counts(t: Tables, date_from=None, date_to=None) -> DataFrame:
    st = status_or_active("status")
    return bookings_in(t, date_from, date_to).agg(
        F.count("*").alias("total"),
        F.count_if(st == "completed").alias("completed"),
        F.count_if(st == "cancelled").alias("cancelled"),
        F.count_if(st == "no_show").alias("no_show"),
    )


def _pct0(n: str, total: str = "total") -> F.Column:
    return F.coalesce(half_up(F.col(n), F.col(total)), F.lit(0.0))


def booking_effectiveness(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """One row: total bookings and the share completed, cancelled and no_show."""
    return _effectiveness_counts(t, date_from, date_to).select(
        "total",
        "completed",
        "cancelled",
        "no_show",
        _pct0("completed").alias("pct_completed"),
        _pct0("cancelled").alias("pct_cancelled"),
        _pct0("no_show").alias("pct_no_show"),
    )


BOOKING_EFFECTIVENESS_SQL = """
WITH c AS (
  SELECT count(*)::BIGINT AS total,
         count(*) FILTER (WHERE coalesce(status, 'active') = 'completed')::BIGINT AS completed,
         count(*) FILTER (WHERE coalesce(status, 'active') = 'cancelled')::BIGINT AS cancelled,
         count(*) FILTER (WHERE coalesce(status, 'active') = 'no_show')::BIGINT AS no_show
  FROM booking)
SELECT total, completed, cancelled, no_show,
  CASE WHEN total = 0 THEN 0.0 ELSE ((20000 * completed + total) // (2 * total)) / 100.0 END
    AS pct_completed,
  CASE WHEN total = 0 THEN 0.0 ELSE ((20000 * cancelled + total) // (2 * total)) / 100.0 END
    AS pct_cancelled,
  CASE WHEN total = 0 THEN 0.0 ELSE ((20000 * no_show + total) // (2 * total)) / 100.0 END
    AS pct_no_show
FROM c
"""


def effectiveness_long(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Booking effectiveness as exactly three rows: completed, cancelled, no_show."""
    wide = booking_effectiveness(t, date_from, date_to)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("status"),
                        F.col(s).alias("total"),
                        F.col(f"pct_{s}").alias("pct"),
                    )
                    for s in ("completed", "cancelled", "no_show")
                ]
            )
        )
    )


EFFECTIVENESS_LONG_SQL = """
WITH c AS (
  SELECT count(*)::BIGINT AS n,
         count(*) FILTER (WHERE coalesce(status, 'active') = 'completed')::BIGINT AS completed,
         count(*) FILTER (WHERE coalesce(status, 'active') = 'cancelled')::BIGINT AS cancelled,
         count(*) FILTER (WHERE coalesce(status, 'active') = 'no_show')::BIGINT AS no_show
  FROM booking),
l AS (
  SELECT 'completed' AS status, completed AS total, n FROM c
  UNION ALL SELECT 'cancelled', cancelled, n FROM c
  UNION ALL SELECT 'no_show', no_show, n FROM c)
SELECT status, total,
  CASE WHEN n = 0 THEN 0.0 ELSE ((20000 * total + n) // (2 * n)) / 100.0 END AS pct
FROM l
"""


def top_rooms(t: Tables, date_from=None, date_to=None, k: int = 10) -> DataFrame:
    """Most booked rooms: occupying bookings per (building, room), top k."""
    k = _check_k(k)
    return (
        bookings_in(t, date_from, date_to, True)
        .groupBy("building", "room")
        .agg(F.count("*").alias("bookings"))
        .orderBy(F.desc("bookings"), "building", "room")
        .limit(k)
    )


TOP_ROOMS_SQL = """
SELECT building, room, count(*)::BIGINT AS bookings
FROM booking
WHERE coalesce(status, 'active') IN ('active', 'completed', 'no_show')
GROUP BY 1, 2 ORDER BY bookings DESC, building, room LIMIT 10
"""


def building_share(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Occupying bookings per building and its share of the filtered total."""
    per = (
        bookings_in(t, date_from, date_to, True)
        .groupBy("building")
        .agg(F.count("*").alias("bookings"))
    )
    # The window runs over the aggregated result, one row per building.
    total = F.sum("bookings").over(Window.partitionBy())
    return per.select(
        "building", "bookings", half_up(F.col("bookings"), total).alias("pct")
    ).orderBy(F.desc("bookings"), "building")


BUILDING_SHARE_SQL = """
WITH per AS (
  SELECT building, count(*)::BIGINT AS bookings FROM booking
  WHERE coalesce(status, 'active') IN ('active', 'completed', 'no_show') GROUP BY 1),
tot AS (SELECT sum(bookings)::BIGINT AS n FROM per)
SELECT building, bookings, ((20000 * bookings + n) // (2 * n)) / 100.0 AS pct
FROM per, tot ORDER BY bookings DESC, building
"""


def usage_by_role(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """(booking, member, enrollment) combinations per role and level, not distinct bookings."""
    b = bookings_in(t, date_from, date_to, True).select("booking_id")
    per_person = (
        members(t)
        .join(b, "booking_id", "left_semi")
        .groupBy("person_id")
        .agg(F.count("*").alias("n"))
    )
    return (
        per_person.join(enrollment_levels(t), "person_id")
        .groupBy("role", "level")
        .agg(F.sum("n").cast("long").alias("bookings"))
        .orderBy(F.desc("bookings"), "role", "level")
    )


USAGE_BY_ROLE_SQL = """
WITH bm AS (SELECT DISTINCT booking_id, person_id FROM booking_member)
SELECT e.role, p.level, count(*)::BIGINT AS bookings
FROM booking b JOIN bm ON bm.booking_id = b.booking_id
JOIN enrollment e ON e.person_id = bm.person_id
JOIN program p ON p.program = e.program
WHERE coalesce(b.status, 'active') IN ('active', 'completed', 'no_show')
GROUP BY 1, 2 ORDER BY bookings DESC, role, level
"""


def top_participants(t: Tables, date_from=None, date_to=None, k: int = 10) -> DataFrame:
    """People with the most distinct occupying bookings, top k."""
    k = _check_k(k)
    b = bookings_in(t, date_from, date_to, True).select("booking_id")
    per_person = (
        members(t)
        .join(b, "booking_id", "left_semi")
        .groupBy("person_id")
        .agg(F.count("*").alias("bookings"))
    )
    people = t.participant.select("person_id", "first_name", "last_name")
    return (
        per_person.join(people, "person_id")
        .select("person_id", "first_name", "last_name", "bookings")
        .orderBy(F.desc("bookings"), "last_name", "first_name", "person_id")
        .limit(k)
    )


TOP_PARTICIPANTS_SQL = """
SELECT p.person_id, p.first_name, p.last_name, count(DISTINCT b.booking_id)::BIGINT AS bookings
FROM booking b JOIN booking_member bm ON bm.booking_id = b.booking_id
JOIN participant p ON p.person_id = bm.person_id
WHERE coalesce(b.status, 'active') IN ('active', 'completed', 'no_show')
GROUP BY 1, 2, 3 ORDER BY bookings DESC, last_name, first_name, person_id LIMIT 10
"""


def top_no_show_rooms(t: Tables, date_from=None, date_to=None, k: int = 10) -> DataFrame:
    """Rooms with the most no_show bookings, top k."""
    k = _check_k(k)
    return (
        bookings_in(t, date_from, date_to)
        .filter(F.col("status") == "no_show")
        .groupBy("building", "room")
        .agg(F.count("*").alias("no_shows"))
        .orderBy(F.desc("no_shows"), "building", "room")
        .limit(k)
    )


TOP_NO_SHOW_ROOMS_SQL = """
SELECT building, room, count(*)::BIGINT AS no_shows FROM booking
WHERE status = 'no_show' GROUP BY 1, 2 ORDER BY no_shows DESC, building, room LIMIT 10
"""


def weekday_slot_distribution(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Occupying bookings per full English weekday name and slot."""
    return (
        bookings_in(t, date_from, date_to, True)
        .groupBy(F.date_format("day", "EEEE").alias("weekday"), "slot_id")
        .agg(F.count("*").alias("bookings"))
        .orderBy(F.desc("bookings"), "weekday", "slot_id")
    )


WEEKDAY_SLOT_DISTRIBUTION_SQL = """
SELECT dayname(day) AS weekday, slot_id, count(*)::BIGINT AS bookings FROM booking
WHERE coalesce(status, 'active') IN ('active', 'completed', 'no_show')
GROUP BY 1, 2 ORDER BY bookings DESC, weekday, slot_id
"""


def room_slot_heatmap(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Occupying bookings per (building, room, weekday, slot) and each cell's share of
    the room's occupying bookings, for capacity planning."""
    cells = (
        bookings_in(t, date_from, date_to, True)
        .groupBy("building", "room", F.date_format("day", "EEEE").alias("weekday"), "slot_id")
        .agg(F.count("*").alias("bookings"))
    )
    # The window runs over aggregated cells: at most 7 weekdays x slots per room.
    room_total = F.sum("bookings").over(Window.partitionBy("building", "room"))
    return cells.select(
        "building", "room", "weekday", "slot_id", "bookings",
        half_up(F.col("bookings"), room_total).alias("pct_of_room"),
    ).orderBy("building", "room", F.desc("bookings"), "weekday", "slot_id")


ROOM_SLOT_HEATMAP_SQL = """
WITH c AS (
  SELECT building, room, dayname(day) AS weekday, slot_id, count(*)::BIGINT AS bookings
  FROM booking WHERE coalesce(status, 'active') IN ('active', 'completed', 'no_show')
  GROUP BY 1, 2, 3, 4),
r AS (SELECT *, sum(bookings) OVER (PARTITION BY building, room) AS n FROM c)
SELECT building, room, weekday, slot_id, bookings,
       ((20000 * bookings + n) // (2 * n)) / 100.0 AS pct_of_room
FROM r ORDER BY building, room, bookings DESC, weekday, slot_id
"""


# Live reports and the columns that name a row of each.
LIVE_REPORTS = {
    "top_slots": ["slot_id"],
    "avg_members_per_room": ["building", "room"],
    "bookings_by_program": ["faculty", "program"],
    "attendance_by_role": ["role", "level"],
    "sanctions_by_role": ["role", "level"],
    "booking_effectiveness": [],
    "top_rooms": ["building", "room"],
    "building_share": ["building"],
    "usage_by_role": ["role", "level"],
    "top_participants": ["person_id"],
    "top_no_show_rooms": ["building", "room"],
    "weekday_slot_distribution": ["weekday", "slot_id"],
}
TOP_K = ("top_slots", "top_rooms", "top_participants", "top_no_show_rooms")


def live_reports(t: Tables, date_from=None, date_to=None, k: int = 10) -> dict[str, DataFrame]:
    """All live reports for one range of days."""
    return {
        name: globals()[name](t, date_from, date_to, **({"k": k} if name in TOP_K else {}))
        for name in LIVE_REPORTS
    }


def long_form(name: str, report: DataFrame) -> DataFrame:
    """One row per row and number of a live report: report, item (its key), measure, value."""
    keys = LIVE_REPORTS[name]
    numbers = [f.name for f in report.schema if f.name not in keys and isinstance(f.dataType, NumericType)]
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    item = F.concat_ws(" | ", *parts) if parts else F.lit("")
    rows = report.select(item.alias("item"), *[F.col(c).cast("double").alias(c) for c in numbers])
    return rows.unpivot("item", numbers, "measure", "value").select(F.lit(name).alias("report"), "item", "measure", "value")
