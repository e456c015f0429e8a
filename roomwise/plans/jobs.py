"""Catalogue of runnable jobs.

Each job is a function ``job(spark, source, **params) -> DataFrame`` that loads the
tables under ``source`` with their declared schemas and runs one operator. Jobs that
change tables also publish a snapshot (see :mod:`roomwise.sources.snapshot`) and
return the decision table read back from it.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roomwise.model import Policy
from roomwise.operators import analytics, checks, cleansing, listings, lookups, maintenance, reports
from roomwise.session import configure
from roomwise.sources import load_tables as read_tables


def _over_tables(op):
    @functools.wraps(op)
    def job(spark: SparkSession, source: str, **params) -> DataFrame:
        configure(spark)
        return op(read_tables(spark, source), **params)

    return job


# Live reports (optional date_from / date_to; k for the top-k reports).
top_slots = _over_tables(reports.top_slots)
avg_members_per_room = _over_tables(reports.avg_members_per_room)
bookings_by_program = _over_tables(reports.bookings_by_program)
attendance_by_role = _over_tables(reports.attendance_by_role)
sanctions_by_role = _over_tables(reports.sanctions_by_role)
booking_effectiveness = _over_tables(reports.booking_effectiveness)
effectiveness_long = _over_tables(reports.effectiveness_long)
top_rooms = _over_tables(reports.top_rooms)
building_share = _over_tables(reports.building_share)
usage_by_role = _over_tables(reports.usage_by_role)
top_participants = _over_tables(reports.top_participants)
top_no_show_rooms = _over_tables(reports.top_no_show_rooms)
weekday_slot_distribution = _over_tables(reports.weekday_slot_distribution)
room_slot_heatmap = _over_tables(reports.room_slot_heatmap)


def publish_reports(
    spark: SparkSession, source: str, date_from=None, date_to=None, k: int = 10, target: str | None = None
) -> DataFrame:
    """Run all live reports for one range of days and publish them together, each in its order.

    Returns one row per report row and measure: report, item, measure, value.
    """
    from roomwise.sources import new_run_dir, publish_snapshot

    configure(spark)
    t = read_tables(spark, source)
    frames = reports.live_reports(t, date_from, date_to, k)
    out = publish_snapshot(spark, frames, target or new_run_dir(spark, "publish_reports"))
    return functools.reduce(DataFrame.union, [reports.long_form(name, df) for name, df in out.items()])


# Stand-alone analytical queries.
room_demand = _over_tables(analytics.room_demand)
slot_demand = _over_tables(analytics.slot_demand)
avg_party_size = _over_tables(analytics.avg_party_size)
program_demand = _over_tables(analytics.program_demand)
seat_occupancy = _over_tables(analytics.seat_occupancy)
attendances_by_role = _over_tables(analytics.attendances_by_role)
sanction_totals = _over_tables(analytics.sanction_totals)
used_vs_unused = _over_tables(analytics.used_vs_unused)
room_cancellations = _over_tables(analytics.room_cancellations)
attendance_rate = _over_tables(analytics.attendance_rate)
room_type_utilization = _over_tables(analytics.room_type_utilization)


# Listings and lookups.


list_bookings = _over_tables(listings.list_bookings)
page_bookings = _over_tables(listings.page_bookings)
list_buildings = _over_tables(listings.list_buildings)
list_rooms = _over_tables(listings.list_rooms)
list_slots = _over_tables(listings.list_slots)
list_participants = _over_tables(listings.list_participants)
list_sanctions = _over_tables(listings.list_sanctions)
booking_board = _over_tables(listings.booking_board)
bookings_of = _over_tables(listings.bookings_of)
find_records = _over_tables(lookups.find_records)
sanction_overlap_report = _over_tables(lookups.sanction_overlap_report)


def resolve_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every typed member token of booking_request to a profile."""
    t = read_tables(spark, source)
    return listings.resolve_profiles(t, listings.request_tokens(t))


def availability(spark: SparkSession, source: str) -> DataFrame:
    """Availability grid for the room-days of booking_request; rejects are published."""
    from roomwise.sources import new_run_dir, publish_snapshot

    configure(spark)
    t = read_tables(spark, source)
    grid, rejects = listings.availability(t, t.booking_request)
    out = publish_snapshot(
        spark, {"availability": grid, "rejects": rejects}, new_run_dir(spark, "availability")
    )
    return out["availability"]


# Cleansing.
def clean_person_ids(spark: SparkSession, source: str) -> DataFrame:
    """Normalize every typed ID of the attendance sheets' present lists."""
    t = read_tables(spark, source)
    return cleansing.clean_person_ids(cleansing.present_tokens(t))


def clean_id_lists(spark: SparkSession, source: str) -> DataFrame:
    """Parse the typed member list of every booking request."""
    return cleansing.clean_id_lists(read_tables(spark, source).booking_request)


validate_participants = _over_tables(cleansing.validate_participants)
validate_slots = _over_tables(cleansing.validate_slots)
find_slot_overlaps = _over_tables(cleansing.find_slot_overlaps)
normalize_status = _over_tables(cleansing.normalize_status)
validate_sanctions = _over_tables(cleansing.validate_sanctions)

# Admission rules judged one request at a time against the stored tables.
check_references = _over_tables(checks.check_references)
participant_roles = _over_tables(checks.participant_roles)
check_eligibility = _over_tables(checks.check_eligibility)
check_capacity = _over_tables(checks.check_capacity)
check_sanctions = _over_tables(checks.check_sanctions)
check_daily_hours = _over_tables(checks.check_daily_hours)
check_weekly_quota = _over_tables(checks.check_weekly_quota)
check_slot_conflict = _over_tables(checks.check_slot_conflict)
booking_rule_audit = _over_tables(checks.booking_rule_audit)


# Booking admission.
def admit_bookings(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Decide every booking request in request_id order and publish the new snapshot.

    Writes booking and booking_member with the accepted rows appended, the decisions
    and the rejects together under ``target`` (a new run folder by default) and
    returns the decisions read back.
    """
    from roomwise.plans.admission import admit
    from roomwise.sources import new_run_dir, publish_snapshot

    configure(spark)
    t = read_tables(spark, source)
    result = admit(t)
    out = publish_snapshot(
        spark,
        {
            "booking": t.booking.unionByName(result.bookings),
            "booking_member": t.booking_member.unionByName(result.members),
            "decisions": result.decisions,
            "rejects": result.rejects,
        },
        target or new_run_dir(spark, "admit_bookings"),
    )
    return out["decisions"]


def admission_what_if(spark: SparkSession, source: str, other: Policy) -> DataFrame:
    """Decisions of all waiting requests under the stored policy and under ``other``."""
    from roomwise.plans import planning

    configure(spark)
    return planning.admission_what_if(read_tables(spark, source), other)


def suggest_rooms(spark: SparkSession, source: str) -> DataFrame:
    """Another free room for every waiting request whose slot is taken."""
    from roomwise.plans import planning

    configure(spark)
    return planning.suggest_rooms(read_tables(spark, source))


def nightly_run(
    spark: SparkSession, source: str, previous: str | None = None, target: str | None = None
) -> DataFrame:
    """Apply all waiting updates, decide all waiting requests on the result, publish the state
    that the next run takes as ``previous``; returns the decisions."""
    from roomwise.plans import planning

    configure(spark)
    return planning.nightly_run(spark, read_tables(spark, source), previous, target)


# Attendance, status changes and sanctions.
def _publish_updates(spark: SparkSession, job: str, result, target: str | None) -> DataFrame:
    from roomwise.sources import new_run_dir, publish_snapshot

    out = publish_snapshot(
        spark,
        {
            "result": result.result,
            "booking": result.booking,
            "booking_member": result.booking_member,
            "sanction": result.sanction,
            "rejects": result.rejects,
        },
        target or new_run_dir(spark, job),
    )
    return out["result"]


def record_attendance(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Apply the attendance sheets of booking_update; publish flags, statuses, sanctions."""
    from roomwise.plans import updates

    configure(spark)
    result = updates.record_attendance(read_tables(spark, source))
    return _publish_updates(spark, "record_attendance", result, target)


def derive_sanctions(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Sanctions for absentees of valid attendance sheets; publishes the sanction table."""
    from roomwise.plans import updates
    from roomwise.sources import new_run_dir, publish_snapshot

    configure(spark)
    t = read_tables(spark, source)
    added = updates.derive_sanctions(t)
    out = publish_snapshot(
        spark,
        {"new_sanctions": added, "sanction": t.sanction.unionByName(added)},
        target or new_run_dir(spark, "derive_sanctions"),
    )
    return out["new_sanctions"]


def change_status(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Apply the status changes of booking_update in seq order; publish the new tables."""
    from roomwise.plans import updates

    configure(spark)
    result = updates.change_status(read_tables(spark, source))
    return _publish_updates(spark, "change_status", result, target)


def apply_booking_updates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply every booking_update row in seq order per booking; publish the new tables."""
    from roomwise.plans import updates

    configure(spark)
    result = updates.apply_booking_updates(read_tables(spark, source))
    return _publish_updates(spark, "apply_booking_updates", result, target)


# Table maintenance: each job takes a batch DataFrame, publishes the new table and
# the decisions together, and returns the decisions read back.
def _maintain(op, table: str):
    @functools.wraps(op)
    def job(spark: SparkSession, source: str, batch: DataFrame, target: str | None = None):
        from roomwise.sources import new_run_dir, publish_snapshot

        configure(spark)
        decisions, new = op(read_tables(spark, source), batch)
        out = publish_snapshot(
            spark, {"decisions": decisions, table: new}, target or new_run_dir(spark, op.__name__)
        )
        return out["decisions"]

    return job




insert_slots = _maintain(maintenance.insert_slots, "slot")
update_slots = _maintain(maintenance.update_slots, "slot")
delete_slots = _maintain(maintenance.delete_slots, "slot")
insert_rooms = _maintain(maintenance.insert_rooms, "room")
update_rooms = _maintain(maintenance.update_rooms, "room")
delete_rooms = _maintain(maintenance.delete_rooms, "room")
insert_participants = _maintain(maintenance.insert_participants, "participant")
update_participants = _maintain(maintenance.update_participants, "participant")
delete_participants = _maintain(maintenance.delete_participants, "participant")
insert_sanctions = _maintain(maintenance.insert_sanctions, "sanction")
update_sanctions = _maintain(maintenance.update_sanctions, "sanction")
delete_sanctions = _maintain(maintenance.delete_sanctions, "sanction")


def purge_people(
    spark: SparkSession,
    source: str,
    people: DataFrame | None = None,
    days: DataFrame | None = None,
    target: str | None = None,
) -> DataFrame:
    """Erase people, or the empty bookings of some days; publish booking, booking_member and sanction together; return counts."""
    from roomwise.sources import new_run_dir, publish_snapshot

    configure(spark)
    counts, new = maintenance.purge_people(read_tables(spark, source), people, days)
    out = publish_snapshot(
        spark,
        {
            "counts": counts,
            "booking": new.booking,
            "booking_member": new.booking_member,
            "sanction": new.sanction,
        },
        target or new_run_dir(spark, "purge_people"),
    )
    return out["counts"]


# Sources, integrity and schema upkeep.
def load_tables(spark: SparkSession, source: str, fmt: str = "parquet", target: str | None = None):
    """Typed load of the twelve tables into one snapshot; returns rows per table.

    A table whose columns or types differ from the declaration fails the job before
    anything is written; the snapshot's manifest is written last.
    """
    from roomwise.sources import new_run_dir, publish_snapshot
    from roomwise.sources.tables import load_all

    configure(spark)
    frames = load_all(spark, source, fmt)
    target = target or new_run_dir(spark, "load_tables")
    publish_snapshot(spark, frames, target)
    return spark.read.json(f"{target}/_manifest", schema="table_name STRING, rows BIGINT")


def import_exports(
    spark: SparkSession, exports: str | Mapping[str, DataFrame], now: dt.datetime | None = None, target: str | None = None
) -> DataFrame:
    """Import the booking database's own exports, a folder or frames by table name; returns the outcomes.

    See :mod:`roomwise.plans.importing`.
    """
    from roomwise.plans import importing
    from roomwise.sources.exports import read_exports

    configure(spark)
    frames = read_exports(spark, exports) if isinstance(exports, str) else exports
    return importing.import_exports(spark, frames, now or dt.datetime.now().replace(microsecond=0), target)


def check_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Every key, reference, not-null, check, enum and length violation of the model."""
    from roomwise.operators.quality import check_constraints as check

    configure(spark)
    return check(read_tables(spark, source))


def load_missing(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Add booking_member to the membership table at ``target`` (a new one by default),
    skipping keys already present."""
    from roomwise.model import schema_of
    from roomwise.sources import bulk, new_run_dir

    configure(spark)
    t = read_tables(spark, source)
    path = target or new_run_dir(spark, "load_missing")
    spark.createDataFrame([], schema_of("booking_member")).write.mode("append").parquet(path)
    current = spark.read.parquet(path)
    add = bulk.load_missing(current, t.booking_member, ["person_id", "booking_id"])
    add.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def append_rows(
    spark: SparkSession, source: str, now=None, target: str | None = None
) -> DataFrame:
    """Write booking_member and booking with defaults filled; return the members."""
    from roomwise.sources import bulk, new_run_dir, publish_snapshot

    configure(spark)
    t = read_tables(spark, source)
    now = now or dt.datetime.now().replace(microsecond=0)
    out = publish_snapshot(
        spark,
        {
            "booking_member": bulk.fill_member_defaults(t.booking_member, now),
            "booking": bulk.fill_booking_defaults(t.booking),
        },
        target or new_run_dir(spark, "append_rows"),
    )
    return out["booking_member"]


def migrate_person_keys(spark: SparkSession, source: str, target: str | None = None):
    """Rewrite person keys to digits in four tables; publish them with the collision report."""
    from roomwise.sources import new_run_dir, publish_snapshot

    configure(spark)
    report, new = cleansing.migrate_person_keys(read_tables(spark, source))
    out = publish_snapshot(
        spark,
        {
            "report": report,
            "participant": new.participant,
            "enrollment": new.enrollment,
            "booking_member": new.booking_member,
            "sanction": new.sanction,
        },
        target or new_run_dir(spark, "migrate_person_keys"),
    )
    return out["report"]


def evolve_participants(
    spark: SparkSession, source: str, admin_ids=(), target: str | None = None
) -> DataFrame:
    """Bring participant rows to the current schema and publish the evolved table.

    Exports made before the type and admin columns existed may lack them.
    """
    from roomwise.model import Tables
    from roomwise.sources import new_run_dir, publish_snapshot, read_table

    configure(spark)
    stored = read_table(spark, source, "participant", optional=("person_type", "is_admin"))
    evolved = cleansing.evolve_participants(Tables(participant=stored), admin_ids)
    out = publish_snapshot(
        spark, {"participant": evolved}, target or new_run_dir(spark, "evolve_participants")
    )
    return out["participant"]


# Streaming versions.
def admit_bookings_stream(spark: SparkSession, source: str, state_dir: str | None = None):
    """Admit booking_request read as a stream; returns the final decisions."""
    from roomwise.streaming import admit_bookings_stream as stream

    return stream(spark, source, state_dir)


def booking_updates_stream(spark: SparkSession, source: str, state_dir: str | None = None):
    """Apply booking_update read as a stream; returns the final per-booking result."""
    from roomwise.streaming import booking_updates_stream as stream

    return stream(spark, source, state_dir)
