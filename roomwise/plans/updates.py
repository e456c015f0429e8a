"""Attendance sheets and status changes applied to bookings, with derived sanctions.

Updates carry a ``seq``; per booking they take effect in seq order. Whether an
update is valid depends on the stored tables alone, except for one rule: a move
into no_show on a booking without members is refused, and whether it is a move
depends on the status left by earlier updates. Bookings without members never
have a valid attendance sheet, so that rule only looks at earlier status
changes and is resolved with a window per booking.

Sanctions start on the booking day and end two calendar months later (clamped
to the month's end). A (person, start) pair that already exists is not added
again, so running a job twice adds nothing the second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomwise.functions import status_for_change, status_or_active
from roomwise.model import Policy, Tables
from roomwise.operators.common import members
from roomwise.sources.snapshot import materialize

KINDS = ("attendance", "status")


@dataclass
class UpdateResult:
    """result: the job's per-booking table; booking, booking_member, sanction: the new
    tables; new_sanctions: the rows added to sanction; rejects: seq, booking_id, reason."""

    result: DataFrame
    booking: DataFrame
    booking_member: DataFrame
    sanction: DataFrame
    new_sanctions: DataFrame
    rejects: DataFrame


def _present_ids(present: F.Column) -> tuple[F.Column, F.Column]:
    """Cleaned present IDs and whether every token is valid (a null list is empty)."""
    cleaned = F.transform(
        F.coalesce(present, F.array().cast("array<string>")),
        lambda x: F.regexp_replace(x, "[^0-9]", ""),
    )
    valid = F.forall(cleaned, lambda x: F.coalesce(F.length(x).between(7, 8), F.lit(False)))
    return cleaned, valid


def of_updated(t: Tables) -> Tables:
    """The tables with only the bookings that updates name, and their distinct members, written once.

    Files of ids are far smaller than their rows in memory, so that joins with them are hinted to
    merge: a broadcast chosen by file size would pass millions of rows through the driver.
    """
    named = t.booking_update.select("booking_id").distinct().hint("merge")
    booking = t.booking.join(named, "booking_id", "left_semi")
    seated = t.booking_member.select("booking_id", "person_id").join(named, "booking_id", "left_semi")
    return t.with_(
        booking=materialize(booking, "updated"),
        booking_member=materialize(seated.dropDuplicates(["booking_id", "person_id"]), "seated"),
    )


def judged_updates(t: Tables, kinds=KINDS) -> DataFrame:
    """Distinct updates of ``kinds`` with their state-independent verdict.

    Columns: seq, booking_id, kind, reason (null when valid so far), present (distinct
    cleaned IDs), sanction_absent, new_status (for status changes), day, stored_status,
    has_members.
    """
    u = t.booking_update.filter(F.col("kind").isin(*kinds)) if kinds else t.booking_update
    u = u.distinct()
    cleaned, valid = _present_ids(F.col("present"))
    u = u.select(
        "seq",
        "booking_id",
        "kind",
        F.array_distinct(cleaned).alias("present"),
        valid.alias("tokens_ok"),
        F.coalesce("sanction_absent", F.lit(True)).alias("sanction_absent"),
        status_for_change("status").alias("new_status"),
    )
    b = t.booking.select(
        "booking_id", "day", status_or_active("status").alias("stored_status"), F.lit(True).alias("_found")
    ).hint("merge")
    m = members(t)
    counts = m.groupBy("booking_id").agg(F.count("*").alias("_n")).hint("merge")
    sheets = u.filter((F.col("kind") == "attendance") & F.col("tokens_ok"))
    strangers = (
        sheets.select("seq", "booking_id", F.explode("present").alias("person_id"))
        .join(m.select("booking_id", "person_id").hint("merge"), ["booking_id", "person_id"], "left_anti")
        .select("seq")
        .distinct()
        .withColumn("_stranger", F.lit(True))
        .hint("merge")
    )
    j = u.join(b, "booking_id", "left").join(counts, "booking_id", "left").join(
        strangers, "seq", "left"
    )
    has_members = F.coalesce(F.col("_n"), F.lit(0)) > 0
    attendance = F.col("kind") == "attendance"
    reason = (
        F.when(~F.col("kind").isin(*KINDS), F.lit("invalid_kind"))
        .when(attendance & ~F.col("tokens_ok"), F.lit("invalid_member"))
        .when(~attendance & F.col("new_status").isNull(), F.lit("invalid_status"))
        .when(F.col("_found").isNull(), F.lit("booking_not_found"))
        .when(attendance & ~has_members, F.lit("no_members"))
        .when(attendance & F.col("_stranger").isNotNull(), F.lit("not_a_member"))
    )
    return j.select(
        "seq",
        "booking_id",
        "kind",
        reason.alias("reason"),
        "present",
        "sanction_absent",
        "new_status",
        "day",
        "stored_status",
        has_members.alias("has_members"),
    )


def settle(judged: DataFrame, span: int = 1 << 16) -> DataFrame:
    """Apply the order-dependent rule and the effects of each valid update.

    Adds ``reason`` for refused moves into no_show on memberless bookings, and for
    accepted updates: result (status after the update), prev (status before it).
    Updates of one booking are ordered in chunks of ``span`` consecutive seqs, so that a
    booking with very many updates is spread over tasks.
    """
    valid = F.col("reason").isNull()
    # On a memberless booking only status changes can be valid. Its status is no_show
    # only while it was stored so and no change to another status came earlier.
    left = (
        judged.filter(valid & ~F.col("has_members") & (F.col("new_status") != "no_show"))
        .groupBy("booking_id")
        .agg(F.min("seq").alias("left_at"))
    )
    left_no_show = F.coalesce(F.col("left_at") < F.col("seq"), F.lit(False))
    still_no_show = (F.col("stored_status") == "no_show") & ~left_no_show
    refused = valid & ~F.col("has_members") & (F.col("new_status") == "no_show") & ~still_no_show
    j = judged.join(left, "booking_id", "left").withColumn(
        "reason", F.when(refused, F.lit("no_members")).otherwise(F.col("reason"))
    )
    attendees = F.size("present")
    result = F.when(
        F.col("kind") == "attendance",
        F.when(attendees > 0, F.lit("completed")).otherwise(F.lit("no_show")),
    ).otherwise(F.col("new_status"))
    ok = j.filter(F.col("reason").isNull()).drop("left_at").withColumn("result", result)
    ok = ok.withColumn("chunk", F.floor(F.col("seq") / F.lit(span)))
    ends = ok.groupBy("booking_id", "chunk").agg(F.max_by("result", "seq").alias("end"))
    earlier = F.lag("end").over(Window.partitionBy("booking_id").orderBy("chunk"))
    ends = ends.select("booking_id", "chunk", earlier.alias("before"))
    inside = F.lag("result").over(Window.partitionBy("booking_id", "chunk").orderBy("seq"))
    return (
        ok.withColumn("prev", inside)
        .join(ends, ["booking_id", "chunk"])
        .withColumn("prev", F.coalesce("prev", "before", "stored_status"))
        .drop("chunk", "before")
    )


def sanction_end(day: F.Column, policy: Policy = Policy()) -> F.Column:
    return F.add_months(day, policy.sanction_months)


def new_sanctions_from(t: Tables, absences: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Distinct (person, start) candidates from ``absences(person_id, day)`` not yet stored."""
    cand = absences.select("person_id", F.col("day").alias("start_date")).distinct()
    existing = t.sanction.select("person_id", "start_date").hint("merge")
    added = cand.join(existing, ["person_id", "start_date"], "left_anti").select(
        "person_id", "start_date", sanction_end(F.col("start_date"), policy).alias("end_date")
    )
    return materialize(added, "sanctions")


def _absentees(t: Tables, sheets: DataFrame) -> DataFrame:
    """Members of each sheet's booking not listed as present: person_id, day, booking_id."""
    m = members(t).select("booking_id", "person_id").hint("merge")
    listed = sheets.select("seq", "booking_id", F.explode("present").alias("person_id"))
    return (
        sheets.select("seq", "booking_id", "day")
        .join(m, "booking_id")
        .join(listed, ["seq", "booking_id", "person_id"], "left_anti")
        .select("person_id", "day", "booking_id")
    )


def _no_show_moves(t: Tables, applied: DataFrame) -> DataFrame:
    """Members of bookings moved into no_show by a status change: person_id, day, booking_id."""
    moves = applied.filter(
        (F.col("kind") == "status") & (F.col("result") == "no_show") & (F.col("prev") != "no_show")
    ).select("booking_id", "day")
    return moves.join(members(t).select("booking_id", "person_id").hint("merge"), "booking_id").select(
        "person_id", "day", "booking_id"
    )


def _publish_tables(t: Tables, status: DataFrame, flags: DataFrame | None, added: DataFrame):
    """New booking (status), booking_member (flags) and sanction tables."""
    booking = t.booking.join(status, "booking_id", "left").select(
        *[
            F.coalesce("new_status_", "status").alias("status") if c == "status" else F.col(c)
            for c in t.booking.columns
        ]
    )
    bm = t.booking_member
    if flags is not None:
        bm = bm.join(flags, "booking_id", "left").select(
            *[
                F.when(F.col("present_").isNotNull(), F.array_contains("present_", F.col("person_id")))
                .otherwise(F.col("attended"))
                .alias("attended")
                if c == "attended"
                else F.col(c)
                for c in t.booking_member.columns
            ]
        )
    sanction = t.sanction.unionByName(added)
    return booking, bm, sanction


def record_attendance(t: Tables, policy: Policy = Policy()) -> UpdateResult:
    """Apply attendance sheets: member flags from the latest valid sheet per booking."""
    named = of_updated(t)
    j = materialize(judged_updates(named, ("attendance",)), "sheets")
    valid = j.filter(F.col("reason").isNull())
    last = valid.groupBy("booking_id").agg(F.max_by("present", "seq").alias("present"))
    result = last.select(
        "booking_id",
        F.when(F.size("present") > 0, F.lit("completed")).otherwise(F.lit("no_show")).alias("status"),
        F.size("present").cast("int").alias("attendees"),
    )
    added = new_sanctions_from(t, _absentees(named, valid.filter(F.col("sanction_absent"))), policy)
    status = result.select("booking_id", F.col("status").alias("new_status_"))
    flags = last.select("booking_id", F.col("present").alias("present_"))
    booking, bm, sanction = _publish_tables(t, status, flags, added)
    rejects = j.filter(F.col("reason").isNotNull()).select("seq", "booking_id", "reason")
    return UpdateResult(result, booking, bm, sanction, added, rejects)


def derive_sanctions(t: Tables, policy: Policy = Policy()) -> DataFrame:
    """Two-month sanctions for absentees of every valid sheet with sanction_absent."""
    named = of_updated(t)
    j = materialize(judged_updates(named, ("attendance",)), "sheets")
    valid = j.filter(F.col("reason").isNull() & F.col("sanction_absent"))
    return new_sanctions_from(t, _absentees(named, valid), policy)


def change_status(t: Tables, policy: Policy = Policy()) -> UpdateResult:
    """Apply status changes in seq order; moving into no_show sanctions all members."""
    named = of_updated(t)
    j = materialize(judged_updates(named, ("status",)), "changes")
    applied = materialize(settle(j), "applied")
    result = applied.groupBy("booking_id").agg(
        F.first("stored_status").alias("old_status"),
        F.max_by("result", "seq").alias("new_status"),
    )
    added = new_sanctions_from(t, _no_show_moves(named, applied), policy)
    status = result.select("booking_id", F.col("new_status").alias("new_status_"))
    booking, bm, sanction = _publish_tables(t, status, None, added)
    rejects = _all_rejects(j, applied)
    return UpdateResult(result, booking, bm, sanction, added, rejects)


def _all_rejects(judged: DataFrame, applied: DataFrame) -> DataFrame:
    """Updates refused by a state-independent rule or by the memberless no_show rule."""
    ok = applied.select("seq")
    return judged.join(ok, "seq", "left_anti").select(
        "seq",
        "booking_id",
        F.coalesce("reason", F.lit("no_members")).alias("reason"),
    )


@dataclass
class UpdateParts:
    """Per-booking effects of a batch of updates, before sanctions are deduplicated.

    final: booking_id, status; last_sheet: booking_id, present_ (the latest valid
    sheet's IDs); absences: person_id, day, booking_id (sanction candidates); rejects.
    """

    final: DataFrame
    last_sheet: DataFrame
    absences: DataFrame
    rejects: DataFrame


def update_parts(t: Tables) -> UpdateParts:
    """Effects of every booking_update row, applied per booking in seq order."""
    named = of_updated(t)
    j = materialize(judged_updates(named, None), "updates")
    applied = materialize(settle(j), "applied")
    final = applied.groupBy("booking_id").agg(F.max_by("result", "seq").alias("status"))
    sheets = applied.filter(F.col("kind") == "attendance")
    last_sheet = sheets.groupBy("booking_id").agg(F.max_by("present", "seq").alias("present_"))
    absences = _absentees(named, sheets.filter(F.col("sanction_absent"))).unionByName(
        _no_show_moves(named, applied)
    )
    return UpdateParts(final, last_sheet, absences, _all_rejects(j, applied))


def combine_parts(t: Tables, parts: UpdateParts, policy: Policy = Policy()) -> UpdateResult:
    """New tables and the per-booking result from the effects of all updates."""
    added = new_sanctions_from(t, parts.absences, policy)
    status = parts.final.select("booking_id", F.col("status").alias("new_status_"))
    booking, bm, sanction = _publish_tables(t, status, parts.last_sheet, added)
    touched = parts.final.select("booking_id")
    flags = (
        bm.join(touched, "booking_id", "left_semi")
        .dropDuplicates(["booking_id", "person_id"])
        .groupBy("booking_id")
        .agg(F.count_if(F.coalesce("attended", F.lit(False))).alias("attendees"))
    )
    days = t.booking.select("booking_id", "day").join(touched, "booking_id", "left_semi")
    per_booking_new = (
        days.join(members(t).select("booking_id", "person_id"), "booking_id")
        .join(added.select("person_id", F.col("start_date").alias("day")), ["person_id", "day"])
        .groupBy("booking_id")
        .agg(F.count("*").alias("new_sanctions"))
    )
    result = (
        parts.final.join(flags, "booking_id", "left")
        .join(per_booking_new, "booking_id", "left")
        .select(
            "booking_id",
            "status",
            F.coalesce("attendees", F.lit(0)).cast("int").alias("attendees"),
            F.coalesce("new_sanctions", F.lit(0)).cast("int").alias("new_sanctions"),
        )
    )
    return UpdateResult(result, booking, bm, sanction, added, parts.rejects)


def apply_booking_updates(t: Tables, policy: Policy = Policy()) -> UpdateResult:
    """Apply attendance sheets and status changes together, per booking in seq order."""
    return combine_parts(t, update_parts(t), policy)


# Reference SQL (DuckDB) for the sheet and status-change jobs.
SHEETS_SQL = r"""
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM booking_update
                 WHERE kind = 'attendance') WHERE rn = 1),
p AS (
  SELECT seq, booking_id, coalesce(sanction_absent, true) AS sa,
    list_transform(coalesce(present, []::VARCHAR[]),
                   lambda x: regexp_replace(x, '[^0-9]', '', 'g')) AS ids
  FROM u),
bm AS (SELECT DISTINCT booking_id, person_id FROM booking_member),
v AS (
  SELECT p.*, b.day, CASE
    WHEN NOT coalesce(list_bool_and(list_transform(ids,
             lambda x: coalesce(length(x) BETWEEN 7 AND 8, false))), true) THEN 'invalid_member'
    WHEN b.booking_id IS NULL THEN 'booking_not_found'
    WHEN NOT EXISTS (SELECT 1 FROM bm WHERE bm.booking_id = p.booking_id) THEN 'no_members'
    WHEN EXISTS (SELECT 1 FROM (SELECT unnest(p.ids) AS x) q
                 WHERE q.x NOT IN (SELECT person_id FROM bm WHERE bm.booking_id = p.booking_id))
      THEN 'not_a_member' END AS reason
  FROM p LEFT JOIN booking b ON b.booking_id = p.booking_id)
"""

RECORD_ATTENDANCE_SQL = SHEETS_SQL + """
, last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY seq DESC) AS r
                 FROM v WHERE reason IS NULL) WHERE r = 1)
SELECT booking_id,
       CASE WHEN len(list_distinct(ids)) > 0 THEN 'completed' ELSE 'no_show' END AS status,
       len(list_distinct(ids))::INT AS attendees
FROM last
"""

DERIVE_SANCTIONS_SQL = SHEETS_SQL + """
, ab AS (
  SELECT DISTINCT bm.person_id, v.day FROM v JOIN bm ON bm.booking_id = v.booking_id
  WHERE v.reason IS NULL AND v.sa AND NOT list_contains(v.ids, bm.person_id))
SELECT person_id, day AS start_date, (day + INTERVAL 2 MONTH)::DATE AS end_date FROM ab
WHERE NOT EXISTS (SELECT 1 FROM sanction s WHERE s.person_id = ab.person_id AND s.start_date = ab.day)
"""

CHANGE_STATUS_SQL = r"""
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM booking_update
                 WHERE kind = 'status') WHERE rn = 1),
n AS (
  SELECT seq, booking_id, CASE
    WHEN status IS NULL OR status = '' THEN NULL
    WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))
         IN ('active', 'cancelled', 'no_show', 'completed')
    THEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) END AS ns
  FROM u),
j AS (
  SELECT n.*, coalesce(b.status, 'active') AS stored, b.booking_id IS NOT NULL AS found,
         EXISTS (SELECT 1 FROM booking_member m WHERE m.booking_id = n.booking_id) AS hm
  FROM n LEFT JOIN booking b ON b.booking_id = n.booking_id),
w AS (
  SELECT *, coalesce(max(CASE WHEN ns <> 'no_show' THEN 1 END) OVER (
      PARTITION BY booking_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
    AS left_ns
  FROM j WHERE ns IS NOT NULL AND found),
a AS (SELECT * FROM w WHERE hm OR ns <> 'no_show' OR (stored = 'no_show' AND left_ns = 0))
SELECT booking_id, any_value(stored) AS old_status, arg_max(ns, seq) AS new_status
FROM a GROUP BY 1
"""
