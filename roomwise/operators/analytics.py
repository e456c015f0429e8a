"""Stand-alone analytical queries over all bookings (no parameters, every status).

They differ from the live reports on purpose: most include cancelled bookings,
match bookings to the room table, or work from memberships alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.functions import half_up, status_or_active
from roomwise.model import Tables
from roomwise.operators.common import enrollment_levels, members
from roomwise.operators.reports import _sanctions_per_role


def _per_room(t: Tables, booking: DataFrame, **aggs) -> DataFrame:
    """Aggregate bookings per (room, building), keeping rooms present in room."""
    rooms = t.room.select("room", "building").distinct()
    return booking.groupBy("room", "building").agg(
        *[v.alias(k) for k, v in aggs.items()]
    ).join(
        rooms, ["room", "building"], "left_semi"
    )


def room_demand(t: Tables) -> DataFrame:
    """Bookings of every status per existing room, most booked first."""
    return _per_room(t, t.booking, bookings=F.count("*")).orderBy(
        F.desc("bookings"), "building", "room"
    )


ROOM_DEMAND_SQL = """
SELECT b.room, b.building, count(*)::BIGINT AS bookings
FROM booking b JOIN room r ON r.room = b.room AND r.building = b.building
GROUP BY 1, 2 ORDER BY bookings DESC, building, room
"""


def slot_demand(t: Tables) -> DataFrame:
    """Bookings of every status per time slot, most used first."""
    return (
        t.booking.groupBy("slot_id")
        .agg(F.count("*").alias("bookings"))
        .join(F.broadcast(t.slot), "slot_id")
        .select("slot_id", "start_time", "end_time", "bookings")
        .orderBy(F.desc("bookings"), "slot_id")
    )


SLOT_DEMAND_SQL = """
SELECT s.slot_id, s.start_time, s.end_time, count(*)::BIGINT AS bookings
FROM booking b JOIN slot s ON s.slot_id = b.slot_id
GROUP BY 1, 2, 3 ORDER BY bookings DESC, slot_id
"""


def avg_party_size(t: Tables) -> DataFrame:
    """Average members per booking per room, over bookings that have members (4 dp)."""
    per_booking = members(t).groupBy("booking_id").agg(F.count("*").alias("n"))
    return (
        t.booking.select("booking_id", "room", "building")
        .join(per_booking, "booking_id")
        .groupBy("room", "building")
        .agg(F.sum("n").alias("s"), F.count("*").alias("c"))
        .select("room", "building", half_up(F.col("s"), F.col("c"), 1, 4).alias("avg_members"))
    )


AVG_PARTY_SIZE_SQL = """
WITH m AS (SELECT booking_id, count(DISTINCT person_id) AS n FROM booking_member GROUP BY 1),
per AS (
  SELECT b.room, b.building, sum(m.n)::BIGINT AS s, count(*)::BIGINT AS c
  FROM booking b JOIN m ON m.booking_id = b.booking_id GROUP BY 1, 2)
SELECT room, building, ((20000 * s + c) // (2 * c)) / 10000.0 AS avg_members FROM per
"""


def program_demand(t: Tables) -> DataFrame:
    """Distinct booking_id per faculty and program, from memberships alone."""
    pairs = (
        t.booking_member.select("booking_id", "person_id")
        .join(t.enrollment.select("person_id", "program"), "person_id")
        .select("booking_id", "program")
        .distinct()
    )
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


PROGRAM_DEMAND_SQL = """
SELECT f.faculty, p.program, count(DISTINCT bm.booking_id)::BIGINT AS bookings
FROM booking_member bm JOIN enrollment e ON e.person_id = bm.person_id
JOIN program p ON p.program = e.program JOIN faculty f ON f.faculty_id = p.faculty_id
GROUP BY 1, 2 ORDER BY bookings DESC, faculty, program
"""


def seat_occupancy(t: Tables) -> DataFrame:
    """100 x attendees / offered seats per building, capacity counted once per booking."""
    attendees = (
        members(t)
        .filter(F.col("attended"))
        .groupBy("booking_id")
        .agg(F.count("*").alias("attendees"))
    )
    rooms = t.room.select("room", "building", "capacity").dropDuplicates(["room", "building"])
    return (
        t.booking.select("booking_id", "room", "building")
        .join(rooms, ["room", "building"])
        .join(attendees, "booking_id", "left")
        .groupBy("building")
        .agg(
            F.sum(F.coalesce("attendees", F.lit(0))).alias("a"),
            F.sum("capacity").alias("c"),
        )
        .select("building", half_up(F.col("a"), F.col("c")).alias("pct"))
    )


SEAT_OCCUPANCY_SQL = """
WITH a AS (
  SELECT booking_id, count(DISTINCT person_id) AS n FROM booking_member
  WHERE attended GROUP BY 1),
per AS (
  SELECT b.building, sum(coalesce(a.n, 0))::BIGINT AS a, sum(r.capacity)::BIGINT AS c
  FROM booking b JOIN room r ON r.room = b.room AND r.building = b.building
  LEFT JOIN a ON a.booking_id = b.booking_id GROUP BY 1)
SELECT building, CASE WHEN c > 0 THEN ((20000 * a + c) // (2 * c)) / 100.0 END AS pct FROM per
"""


def attendances_by_role(t: Tables) -> DataFrame:
    """Distinct bookings and person-level attendances per role and level."""
    m = members(t).select(
        "booking_id", "person_id", F.coalesce("attended", F.lit(False)).alias("attended")
    )
    return (
        m.join(enrollment_levels(t), "person_id")
        .groupBy("role", "level")
        .agg(
            F.count_distinct("booking_id").alias("bookings"),
            F.count_if("attended").alias("attendances"),
        )
    )


ATTENDANCES_BY_ROLE_SQL = """
WITH bm AS (SELECT DISTINCT booking_id, person_id, attended FROM booking_member)
SELECT e.role, p.level, count(DISTINCT bm.booking_id)::BIGINT AS bookings,
       count(*) FILTER (WHERE coalesce(bm.attended, false))::BIGINT AS attendances
FROM bm JOIN enrollment e ON e.person_id = bm.person_id
JOIN program p ON p.program = e.program GROUP BY 1, 2
"""


def sanction_totals(t: Tables) -> DataFrame:
    """All-time sanction x enrollment counts per role and level."""
    return _sanctions_per_role(t.sanction, t)


SANCTION_TOTALS_SQL = """
SELECT e.role, p.level, count(*)::BIGINT AS sanctions
FROM sanction s JOIN enrollment e ON e.person_id = s.person_id
JOIN program p ON p.program = e.program GROUP BY 1, 2
"""


def used_vs_unused(t: Tables) -> DataFrame:
    """Share of all bookings completed versus cancelled or no_show; null on no bookings."""
    st = status_or_active("status")
    return t.booking.agg(
        F.count("*").alias("n"),
        F.count_if(st == "completed").alias("used"),
        F.count_if(st.isin("cancelled", "no_show")).alias("unused"),
    ).select(
        half_up(F.col("used"), F.col("n")).alias("pct_used"),
        half_up(F.col("unused"), F.col("n")).alias("pct_unused"),
    )


USED_VS_UNUSED_SQL = """
WITH c AS (
  SELECT count(*)::BIGINT AS n,
         count(*) FILTER (WHERE status = 'completed')::BIGINT AS used,
         count(*) FILTER (WHERE status IN ('cancelled', 'no_show'))::BIGINT AS unused
  FROM booking)
SELECT CASE WHEN n > 0 THEN ((20000 * used + n) // (2 * n)) / 100.0 END AS pct_used,
       CASE WHEN n > 0 THEN ((20000 * unused + n) // (2 * n)) / 100.0 END AS pct_unused
FROM c
"""


def room_cancellations(t: Tables) -> DataFrame:
    """Cancelled bookings per existing room, most cancelled first."""
    b = t.booking.filter(F.col("status") == "cancelled")
    return _per_room(t, b, cancellations=F.count("*")).orderBy(
        F.desc("cancellations"), "building", "room"
    )


ROOM_CANCELLATIONS_SQL = """
SELECT b.room, b.building, count(*)::BIGINT AS cancellations
FROM booking b JOIN room r ON r.room = b.room AND r.building = b.building
WHERE b.status = 'cancelled' GROUP BY 1, 2 ORDER BY cancellations DESC, building, room
"""


def attendance_rate(t: Tables) -> DataFrame:
    """Per person, percentage of their memberships attended."""
    per = members(t).groupBy("person_id").agg(
        F.count("*").alias("n"), F.count_if(F.coalesce("attended", F.lit(False))).alias("a")
    )
    return (
        per.join(t.participant.select("person_id", "first_name", "last_name"), "person_id")
        .select("person_id", "first_name", "last_name", half_up(F.col("a"), F.col("n")).alias("pct"))
        .orderBy(F.desc("pct"), "person_id")
    )


ATTENDANCE_RATE_SQL = """
WITH bm AS (SELECT DISTINCT booking_id, person_id, attended FROM booking_member),
per AS (
  SELECT person_id, count(*)::BIGINT AS n,
         count(*) FILTER (WHERE coalesce(attended, false))::BIGINT AS a FROM bm GROUP BY 1)
SELECT p.person_id, p.first_name, p.last_name, ((20000 * a + n) // (2 * n)) / 100.0 AS pct
FROM per JOIN participant p ON p.person_id = per.person_id ORDER BY pct DESC, person_id
"""


def room_type_utilization(t: Tables) -> DataFrame:
    """Completed share of bookings per room type."""
    per_room = t.booking.groupBy("room", "building").agg(
        F.count("*").alias("n"),
        F.count_if(status_or_active("status") == "completed").alias("done"),
    )
    rooms = t.room.select("room", "building", "room_type").dropDuplicates(["room", "building"])
    return (
        per_room.join(rooms, ["room", "building"])
        .groupBy("room_type")
        .agg(F.sum("done").alias("done"), F.sum("n").alias("n"))
        .select("room_type", half_up(F.col("done"), F.col("n")).alias("pct"))
        .orderBy(F.desc("pct"), "room_type")
    )


ROOM_TYPE_UTILIZATION_SQL = """
WITH per AS (
  SELECT r.room_type, count(*)::BIGINT AS n,
         count(*) FILTER (WHERE b.status = 'completed')::BIGINT AS done
  FROM booking b JOIN room r ON r.room = b.room AND r.building = b.building GROUP BY 1)
SELECT room_type, ((20000 * done + n) // (2 * n)) / 100.0 AS pct FROM per
ORDER BY pct DESC, room_type
"""
