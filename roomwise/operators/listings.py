"""Listings and lookups. Point lookups are joins against a DataFrame of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.functions import (
    clean_id,
    name_key,
    parse_seconds,
    seconds_to_hhmm,
    seconds_to_hhmmss,
    status_or_active,
    trim_ws,
)
from roomwise.model import Tables
from roomwise.operators.common import number_rows

BOOKING_COLUMNS = ["booking_id", "room", "building", "day", "slot_id", "status", "members"]


def member_lists(t: Tables) -> DataFrame:
    """Per booking: distinct member IDs, ascending, comma-joined; and their number."""
    people = t.booking_member.groupBy("booking_id").agg(F.collect_set("person_id").alias("people"))
    return people.select(
        "booking_id",
        F.array_join(F.array_sort("people"), ",").alias("members"),
        F.size("people").alias("member_count"),
    )


def _filtered(t: Tables, day=None, building=None, room=None, slot_id=None) -> DataFrame:
    b = t.booking
    if day is not None:
        b = b.filter(F.col("day") == F.lit(day).cast("date"))
    if building is not None:
        b = b.filter(name_key("building") == name_key(F.lit(building)))
    if room is not None:
        b = b.filter(name_key("room") == name_key(F.lit(room)))
    if slot_id is not None:
        b = b.filter(F.col("slot_id") == int(slot_id))
    return b


def _with_members(t: Tables, b: DataFrame) -> DataFrame:
    lists = member_lists(t).select("booking_id", "members")
    return b.join(lists, "booking_id", "left").select(
        "booking_id",
        "room",
        "building",
        "day",
        "slot_id",
        status_or_active("status").alias("status"),
        "members",
    )


def list_bookings(t: Tables, day=None, building=None, room=None, slot_id=None) -> DataFrame:
    """Bookings with their comma-joined member list (null when none), by day, slot, place."""
    b = _filtered(t, day, building, room, slot_id)
    return _with_members(t, b).orderBy("day", "slot_id", "building", "room")


LIST_BOOKINGS_SQL = """
WITH m AS (
  SELECT booking_id, string_agg(DISTINCT person_id, ',' ORDER BY person_id) AS members
  FROM booking_member GROUP BY 1)
SELECT b.booking_id, b.room, b.building, b.day, b.slot_id,
       coalesce(b.status, 'active') AS status, m.members
FROM booking b LEFT JOIN m ON m.booking_id = b.booking_id
ORDER BY b.day, b.slot_id, b.building, b.room
"""


def bookings_of(
    t: Tables, people: DataFrame, day=None, building=None, room=None, slot_id=None
) -> DataFrame:
    """Bookings including any of ``people`` (column person_id), listing all their members."""
    hits = t.booking_member.join(people.select("person_id"), "person_id", "left_semi").select(
        "booking_id"
    )
    b = _filtered(t, day, building, room, slot_id).join(hits, "booking_id", "left_semi")
    return _with_members(t, b).orderBy(
        F.desc("day"), F.desc("slot_id"), "building", "room"
    )


def page_bookings(
    t: Tables, offset: int = 0, limit: int | None = None, rows: DataFrame | None = None
) -> DataFrame:
    """One page of an ordered booking listing (:func:`list_bookings` by default, or the
    ordered ``rows`` of :func:`bookings_of`): rows offset+1 .. offset+limit.

    Of the default listing, bookings are paged first and only the page's members are listed.
    Without a limit, its rows are numbered across partitions instead of passing one task.
    """
    if offset < 0:
        raise ValueError("offset must be >= 0")
    if limit is not None and not 1 <= limit <= 500:
        raise ValueError("limit must be between 1 and 500")
    if rows is None:
        order = ["day", "slot_id", "building", "room"]
        page = t.booking
        if limit is not None:
            page = page.orderBy(*order).offset(offset).limit(limit)
        elif offset:
            page = number_rows(page.withColumn("_at", F.struct(*order)), "_at").filter(F.col("_n") > offset)
        return _with_members(t, page).orderBy(*order)
    if offset:
        rows = rows.offset(offset)
    if limit is not None:
        rows = rows.limit(limit)
    return rows


def viewer_is_admin(t: Tables, viewer: str) -> bool | None:
    """Effective admin flag of one person; None when unknown (a single-row lookup)."""
    row = (
        t.participant.filter(F.col("person_id") == viewer)
        .select(
            (
                F.coalesce("is_admin", F.lit(False))
                | F.coalesce("person_type", F.lit("student")).isin("teacher", "postgrad")
            ).alias("admin")
        )
        .limit(1)
        .collect()
    )
    return row[0]["admin"] if row else None


def booking_board(t: Tables, viewer: str, status: str | None = None) -> DataFrame:
    """The board a user sees: every booking for admins, else their own bookings."""
    admin = viewer_is_admin(t, viewer)
    b = t.booking
    if admin is None:
        b = b.limit(0)
    elif not admin:
        own = t.booking_member.filter(F.col("person_id") == viewer).select("booking_id")
        b = b.join(own, "booking_id", "left_semi")
    if status is not None:
        b = b.filter(status_or_active("status") == status)
    slots = t.slot.select(
        "slot_id",
        F.concat_ws(
            " - ",
            seconds_to_hhmm(parse_seconds("start_time")),
            seconds_to_hhmm(parse_seconds("end_time")),
        ).alias("slot_label"),
    )
    return (
        b.join(member_lists(t), "booking_id", "left")
        .join(F.broadcast(slots), "slot_id", "left")
        .select(
            "booking_id",
            "room",
            "building",
            "day",
            "slot_id",
            status_or_active("status").alias("status"),
            "members",
            F.coalesce("member_count", F.lit(0)).cast("int").alias("member_count"),
            "slot_label",
        )
        .orderBy("day", "slot_id", "building", "room")
    )


def resolve_rooms(t: Tables, df: DataFrame) -> DataFrame:
    """Attach the stored room matching ``room`` and ``building`` ignoring case, accents and
    trailing white space: columns stored_room, stored_building, capacity, room_type (null
    when no room matches)."""
    rooms = (
        t.room.select(
            name_key("room").alias("_rk"),
            name_key("building").alias("_bk"),
            F.col("room").alias("stored_room"),
            F.col("building").alias("stored_building"),
            "capacity",
            "room_type",
        )
        .groupBy("_rk", "_bk")
        .agg(
            F.min_by(
                F.struct("stored_room", "stored_building", "capacity", "room_type"),
                F.struct("stored_building", "stored_room"),
            ).alias("_r")
        )
        .select("_rk", "_bk", "_r.*")
    )
    keyed = df.withColumn("_rk", name_key("room")).withColumn("_bk", name_key("building"))
    return keyed.join(rooms, ["_rk", "_bk"], "left").drop("_rk", "_bk")


def availability(t: Tables, room_days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Slot-by-slot grid for the requested (room, building, day) triples.

    Returns ``(grid, rejects)``; room-days naming no stored room are rejected.
    """
    resolved = resolve_rooms(t, room_days.select("room", "building", "day").distinct())
    rejects = resolved.filter(F.col("stored_room").isNull()).select(
        "room", "building", "day", F.lit("room_not_found").alias("reason")
    )
    ids = t.slot.agg(F.collect_set("slot_id")).scalar()
    cells = (
        resolved.filter(F.col("stored_room").isNotNull())
        .select(
            F.col("stored_room").alias("room"), F.col("stored_building").alias("building"), "day"
        )
        .distinct()
        .withColumn("_ids", ids)
        .select("room", "building", "day", F.explode("_ids").alias("slot_id"))
    )
    held = t.booking.select(
        "room", "building", "day", "slot_id", status_or_active("status").alias("status")
    )
    grid = cells.join(held, ["room", "building", "day", "slot_id"], "left").select(
        "room",
        "building",
        "day",
        "slot_id",
        F.coalesce(F.col("status") == "active", F.lit(False)).alias("reserved"),
        "status",
    )
    return grid.orderBy("room", "building", "day", "slot_id"), rejects


def list_buildings(t: Tables) -> DataFrame:
    """Distinct buildings that have at least one room, ascending."""
    return t.room.select("building").distinct().orderBy("building")


LIST_BUILDINGS_SQL = "SELECT DISTINCT building FROM room ORDER BY building"


def list_rooms(t: Tables, building: str | None = None) -> DataFrame:
    """Rooms, optionally of one building, by building and room."""
    r = t.room
    if building is not None:
        r = r.filter(name_key("building") == name_key(F.lit(building)))
    return r.select("room", "building", "capacity", "room_type").orderBy("building", "room")


LIST_ROOMS_SQL = "SELECT room, building, capacity, room_type FROM room ORDER BY building, room"


def list_slots(t: Tables) -> DataFrame:
    """Slots by id with zero-padded HH:MM:SS times and length in seconds."""
    s = t.slot.select(
        "slot_id",
        parse_seconds("start_time").alias("a"),
        parse_seconds("end_time").alias("b"),
    )
    return s.select(
        "slot_id",
        seconds_to_hhmmss("a").alias("start_time"),
        seconds_to_hhmmss("b").alias("end_time"),
        (F.col("b") - F.col("a")).alias("seconds"),
    ).orderBy("slot_id")


def list_participants(t: Tables) -> DataFrame:
    """Participant directory without the admin flag, by surname, name and ID."""
    return t.participant.select(
        "person_id",
        "first_name",
        "last_name",
        "email",
        F.coalesce("person_type", F.lit("student")).alias("person_type"),
    ).orderBy("last_name", "first_name", "person_id")


LIST_PARTICIPANTS_SQL = """
SELECT person_id, first_name, last_name, email, coalesce(person_type, 'student') AS person_type
FROM participant ORDER BY last_name, first_name, person_id
"""


def typed_tokens(text: F.Column) -> F.Column:
    """Comma-separated tokens trimmed of white space, blanks dropped."""
    return F.filter(F.transform(F.split(text, ","), lambda x: trim_ws(x)), lambda x: x != "")


def resolve_profiles(t: Tables, raw_ids: DataFrame) -> DataFrame:
    """Resolve raw typed IDs (column raw_id) to profiles with effective admin rights."""
    ids = raw_ids.select("raw_id").distinct().withColumn("person_id", clean_id("raw_id"))
    people = t.participant.select(
        "person_id",
        "first_name",
        "last_name",
        F.coalesce("person_type", F.lit("student")).alias("person_type"),
        "is_admin",
        F.lit(True).alias("found"),
    )
    j = ids.join(people, "person_id", "left")
    found = F.coalesce("found", F.lit(False))
    return j.select(
        "raw_id",
        "person_id",
        found.alias("found"),
        "first_name",
        "last_name",
        "person_type",
        F.when(
            found,
            F.coalesce("is_admin", F.lit(False)) | F.col("person_type").isin("teacher", "postgrad"),
        ).alias("effective_admin"),
    )


def request_tokens(t: Tables) -> DataFrame:
    """Every trimmed, non-blank token typed in booking_request.members_text, as raw_id."""
    return explode_tokens(t.booking_request, "members_text")


def explode_tokens(df: DataFrame, column: str) -> DataFrame:
    """One row (raw_id) per comma-separated token of ``column``, trimmed, blanks dropped."""
    return (
        df.select(F.explode(F.split(column, ",")).alias("_tok"))
        .select(trim_ws("_tok").alias("raw_id"))
        .filter(F.col("raw_id") != "")
    )


RESOLVE_PROFILES_SQL = r"""
WITH tok AS (
  SELECT DISTINCT regexp_replace(x, '^\s+|\s+$', '', 'g') AS raw_id
  FROM (SELECT unnest(string_split(members_text, ',')) AS x FROM booking_request)),
ids AS (
  SELECT raw_id,
    CASE WHEN length(regexp_replace(raw_id, '[^0-9]', '', 'g')) BETWEEN 7 AND 8
         THEN regexp_replace(raw_id, '[^0-9]', '', 'g') END AS person_id
  FROM tok WHERE raw_id <> '')
SELECT i.raw_id, i.person_id, p.person_id IS NOT NULL AS found, p.first_name, p.last_name,
  CASE WHEN p.person_id IS NOT NULL THEN coalesce(p.person_type, 'student') END AS person_type,
  CASE WHEN p.person_id IS NOT NULL THEN coalesce(p.is_admin, false)
       OR coalesce(p.person_type, 'student') IN ('teacher', 'postgrad') END AS effective_admin
FROM ids i LEFT JOIN participant p ON p.person_id = i.person_id
"""


def list_sanctions(t: Tables, people: DataFrame | None = None) -> DataFrame:
    """Sanctions of the given people (everyone when None), newest first."""
    s = t.sanction
    if people is not None:
        s = s.join(people.select("person_id"), "person_id", "left_semi")
    return s.select("person_id", "start_date", "end_date").orderBy(
        F.desc("start_date"), "person_id"
    )


LIST_SANCTIONS_SQL = """
SELECT person_id, start_date, end_date FROM sanction ORDER BY start_date DESC, person_id
"""


# Seconds of an h:m:s text in DuckDB, null when malformed (as parse_seconds).
SLOT_SECONDS_SQL = r"""
WITH p AS (
  SELECT slot_id, start_time, end_time,
    regexp_extract(start_time, '^\s*(\d{1,9})\s*:\s*(\d{1,9})\s*:\s*(\d{1,9})\s*$', ['h', 'm', 's']) AS a,
    regexp_extract(end_time, '^\s*(\d{1,9})\s*:\s*(\d{1,9})\s*:\s*(\d{1,9})\s*$', ['h', 'm', 's']) AS b
  FROM slot),
secs AS (
  SELECT slot_id,
    CASE WHEN a.h <> '' AND a.m::INT <= 59 AND a.s::INT <= 59
         THEN a.h::BIGINT * 3600 + a.m::INT * 60 + a.s::INT END AS a,
    CASE WHEN b.h <> '' AND b.m::INT <= 59 AND b.s::INT <= 59
         THEN b.h::BIGINT * 3600 + b.m::INT * 60 + b.s::INT END AS b
  FROM p)
"""

LIST_SLOTS_SQL = SLOT_SECONDS_SQL + """
SELECT slot_id,
  printf('%02d:%02d:%02d', a // 3600, (a % 3600) // 60, a % 60) AS start_time,
  printf('%02d:%02d:%02d', b // 3600, (b % 3600) // 60, b % 60) AS end_time,
  (b - a)::INT AS seconds
FROM secs ORDER BY slot_id
"""

AVAILABILITY_SQL = r"""
WITH rd AS (SELECT DISTINCT room, building, day FROM booking_request),
rk AS (
  SELECT lower(strip_accents(regexp_replace(room, '\s+$', ''))) AS rk,
         lower(strip_accents(regexp_replace(building, '\s+$', ''))) AS bk, room, building
  FROM room),
res AS (
  SELECT DISTINCT rk.room, rk.building, rd.day FROM rd
  JOIN rk ON rk.rk = lower(strip_accents(regexp_replace(rd.room, '\s+$', '')))
         AND rk.bk = lower(strip_accents(regexp_replace(rd.building, '\s+$', '')))),
cells AS (SELECT res.*, s.slot_id FROM res CROSS JOIN (SELECT DISTINCT slot_id FROM slot) s)
SELECT c.room, c.building, c.day, c.slot_id,
  coalesce(coalesce(b.status, 'active') = 'active' AND b.booking_id IS NOT NULL, false) AS reserved,
  CASE WHEN b.booking_id IS NOT NULL THEN coalesce(b.status, 'active') END AS status
FROM cells c LEFT JOIN booking b
  ON b.room = c.room AND b.building = c.building AND b.day = c.day AND b.slot_id = c.slot_id
"""
