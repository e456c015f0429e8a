"""Planning on top of booking admission: other policies, other rooms, and the nightly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.model import Policy, Tables
from roomwise.operators.id_ranges import ids_within, merge_ids
from roomwise.plans.admission import SLOT_KEY, Admission, admit, prepare, stored_rows
from roomwise.plans.updates import apply_booking_updates
from roomwise.sources.snapshot import Publication, manifest, materialize, month_of, new_run_dir, read_snapshot


def admission_what_if(t: Tables, other: Policy, stored: Policy = Policy()) -> DataFrame:
    """Decisions of all waiting requests under the stored policy and under another one.

    Each run starts from the stored tables and sees only what it accepted itself.
    """
    ready = prepare(t)
    now = admit(t, stored, ready=ready).decisions.select("request_id", F.col("decision").alias("stored_decision"))
    then = admit(t, other, ready=ready).decisions.select("request_id", F.col("decision").alias("other_decision"))
    return now.join(then, "request_id")


def suggest_rooms(t: Tables, admission: Admission | None = None) -> DataFrame:
    """Another free room for every request that was refused only because its slot is taken.

    The room is in the same building, of the same type, seats the group and has no booking of
    any status at that time, accepted requests included. The smallest such room is suggested,
    or null. A building's rooms travel as one array, so requests are never multiplied by rooms.
    """
    done = admission or admit(t)
    refused = done.rejects.filter(F.col("reason") == "slot_taken").select("request_id")
    asked = done.ready.requests.join(refused, "request_id").join(done.ready.places, "place").select(
        "request_id",
        "building",
        "room",
        "room_type",
        "day",
        "slot_id",
        F.size("people").alias("people"),
    )
    time = ["building", "day", "slot_id"]
    taken = t.booking.select(*SLOT_KEY).union(done.bookings.select(*SLOT_KEY))
    taken = taken.join(asked.select(*time).distinct(), time, "left_semi")
    taken = taken.groupBy(*time).agg(F.collect_set("room").alias("taken"))
    seats = F.struct("capacity", F.col("room").alias("name"), F.col("room_type").alias("kind"))
    rooms = t.room.groupBy("building").agg(F.array_sort(F.collect_set(seats)).alias("rooms"))
    fits = F.filter(
        "rooms",
        lambda r: (r["kind"] == F.col("room_type"))
        & (r["capacity"] >= F.col("people"))
        & (r["name"] != F.col("room"))
        & ~F.array_contains("taken", r["name"]),
    )
    return asked.join(taken, time).join(rooms, "building").select(
        "request_id", "building", F.get(fits, F.lit(0))["name"].alias("suggested_room")
    )


STATE = ("booking", "booking_member", "sanction")
FEEDS = {"handled_updates": ("booking_update", "seq"), "handled_requests": ("booking_request", "request_id")}


def months_in(rows: DataFrame) -> set[int]:
    """The months of a table's ``day``."""
    return {r.month for r in rows.select(month_of(F.col("day")).alias("month")).distinct().collect()}


def by_month(booking: DataFrame, members: DataFrame) -> DataFrame:
    """Members with the month of their booking, 0 where it does not exist."""
    months = booking.select("booking_id", month_of(F.col("day")).alias("month"))
    return members.join(months, "booking_id", "left").select(*members.columns, F.coalesce("month", F.lit(0)).alias("month"))


def nightly_run(
    spark: SparkSession, t: Tables, previous: str | None = None, target: str | None = None
) -> DataFrame:
    """Apply all waiting updates, then decide all waiting requests on the result.

    ``previous`` is the folder that the last run published: this one starts from its bookings,
    members and sanctions, and skips the updates and requests that it or earlier runs handled.
    A folder without its manifest is incomplete and refused. Everything is published together
    under ``target``: the three tables, decisions, refused requests, rejected updates, and the
    ranges of ids of all feed rows handled so far.

    The tables are stored by month. Only months with a booking that is updated or accepted are
    written; ``target`` refers to ``previous`` for the others.
    """
    handled = {}
    for name, (feed, key) in FEEDS.items():
        rows = getattr(t, feed)
        ranges = rows.select(F.col(key).alias("first"), F.col(key).alias("last"))
        if previous:
            before = read_snapshot(spark, previous, name)
            done = ids_within(rows.select(key), before)
            t = t.with_(**{feed: materialize(rows.join(done, key, "left_anti").select(rows.columns), "waiting")})
            ranges = ranges.union(before)
        handled[name] = merge_ids(ranges)

    def stored(months: set[int]) -> dict[str, DataFrame]:
        return {name: read_snapshot(spark, previous, name, months) for name in STATE}

    touched, part = set(), t
    if previous:
        whole = read_snapshot(spark, previous, "booking")
        touched = months_in(whole.join(t.booking_update.select("booking_id"), "booking_id", "left_semi"))
        # Updates, and the sanctions that follow from them, stay within their booking's month.
        part = t.with_(**stored(touched))
    updated = apply_booking_updates(part)
    new = {name: materialize(getattr(updated, name), name) for name in STATE}
    state = new
    if previous:
        kept = {e.month for name in STATE for e in manifest(spark, previous, name) if e.month is not None} - touched
        rest = stored(kept)
        state = {name: new[name].unionByName(rest[name]) for name in STATE}
    admitted = admit(t.with_(**state))
    accepted, seated = stored_rows(admitted.won.withColumn("month", month_of(F.col("day"))), "month")
    filled = months_in(accepted) if previous else set()
    if previous:
        late = stored(filled - touched)
        new = {name: new[name].unionByName(late[name]) for name in STATE}
    booking = new["booking"].unionByName(accepted)
    members = by_month(booking, new["booking_member"]).unionByName(seated)
    changed = touched | filled
    out = Publication(spark, target or new_run_dir(spark, "nightly_run"))
    out.add_months("booking", booking.withColumn("month", month_of(F.col("day"))), previous, changed)
    out.add_months("booking_member", members, previous, changed)
    out.add_months("sanction", new["sanction"].withColumn("month", month_of(F.col("start_date"))), previous, changed)
    decisions = out.add("decisions", admitted.decisions)
    for name, df in {"refused_requests": admitted.rejects, "rejected_updates": updated.rejects, **handled}.items():
        out.add(name, df)
    out.commit()
    return decisions
