"""Looking up a batch of typed keys, and people whose sanctions overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomwise.functions import clean_id, name_key
from roomwise.model import Policy, Tables
from roomwise.operators.common import spread
from roomwise.operators.listings import list_participants, list_slots

DETAILS = {
    "room": ["capacity", "room_type"],
    "slot": ["start_time", "end_time"],
    "participant": ["first_name", "last_name", "email", "person_type"],
}


def find_records(t: Tables, keys: DataFrame) -> DataFrame:
    """What is stored under each distinct typed key (kind, building, name).

    ``kind`` is room, slot or participant; ``name`` is a room's name, a slot's id or a
    person's ID as typed, ``building`` matters for rooms only. Rooms match by name, ignoring
    case, accents and trailing white space; people match by digits. ``outcome`` is found,
    not_found, or invalid for a person's ID without 7 or 8 digits. Keys meet all three tables
    in one join.
    """

    def stored(kind: str, rows: DataFrame, place, name, *order: str) -> DataFrame:
        first = F.min(F.struct(*order, *DETAILS[kind])).alias("first")
        rows = rows.groupBy(place.alias("_place"), name.cast("string").alias("_name")).agg(first)
        return rows.select(F.lit(kind).alias("kind"), "_place", "_name", *[f"first.{c}" for c in DETAILS[kind]])

    none = F.lit("")
    records = (
        stored("room", t.room, name_key("building"), name_key("room"), "building", "room")
        .unionByName(stored("slot", list_slots(t), none, F.col("slot_id")), allowMissingColumns=True)
        .unionByName(stored("participant", list_participants(t), none, F.col("person_id")), allowMissingColumns=True)
        .withColumn("_found", F.lit(True))
    )
    kind = F.col("kind")
    typed = keys.select("kind", "building", "name").distinct()
    typed = typed.withColumns(
        {
            "_place": F.when(kind == "room", name_key("building")).otherwise(none),
            "_name": F.when(kind == "room", name_key("name"))
            .when(kind == "slot", F.col("name").try_cast("int").cast("string"))
            .otherwise(clean_id("name")),
        }
    )
    outcome = (
        F.when((kind == "participant") & F.col("_name").isNull(), F.lit("invalid"))
        .when(F.col("_found").isNull(), F.lit("not_found"))
        .otherwise(F.lit("found"))
    )
    columns = [c for names in DETAILS.values() for c in names]
    return typed.join(records, ["kind", "_place", "_name"], "left").select(
        "kind", "building", "name", outcome.alias("outcome"), *columns
    )


def sanction_overlap_report(t: Tables, policy: Policy = Policy()) -> DataFrame:
    """Groups of a person's sanctions that share days, with the days each group covers.

    ``automatic`` counts the sanctions that a missed booking can have caused: they have the
    usual length and the person had a booking on their first day. The others are ``manual``.
    Windows are per person, who has one sanction a day at most.
    """
    valid = t.sanction.filter(F.col("person_id").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    ranges = valid.groupBy("person_id", "start_date").agg(F.max("end_date").alias("end_date"))
    in_order = Window.partitionBy("person_id").orderBy("start_date")
    covered = F.max("end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start_date") > covered, F.lit(True)).cast("int")
    grouped = ranges.withColumn("apart", apart).withColumn("group", F.sum("apart").over(in_order))
    size = F.count("*").over(Window.partitionBy("person_id", "group"))
    shared = grouped.withColumn("size", size).filter("size > 1")

    usual = F.col("end_date") == F.add_months("start_date", policy.sanction_months)
    people = shared.filter(usual).select("person_id").distinct()
    # Bookings take little room in files and much in memory, so that they aren't broadcast.
    days = t.booking.select("booking_id", F.col("day").alias("start_date")).hint("merge")
    booked = (
        spread(t.booking_member.select("person_id", "booking_id"), "person_id")
        .join(people, "person_id", "left_semi")
        .join(days, "booking_id")
        .select("person_id", "start_date", F.lit(True).alias("booked"))
        .distinct()
    )
    automatic = F.count_if(usual & F.col("booked").isNotNull())
    return (
        shared.join(booked, ["person_id", "start_date"], "left")
        .groupBy("person_id", "group")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.count("*").alias("sanctions"),
            automatic.alias("automatic"),
            (F.count("*") - automatic).alias("manual"),
        )
        .drop("group")
    )


SANCTION_OVERLAP_REPORT_SQL = """
WITH s AS (
  SELECT person_id, start_date, max(end_date) AS end_date FROM sanction
  WHERE person_id IS NOT NULL AND end_date >= start_date GROUP BY 1, 2),
auto AS (
  SELECT *, end_date = (start_date + INTERVAL 2 MONTH)::DATE AND EXISTS (
      SELECT 1 FROM booking_member m JOIN booking b USING (booking_id)
      WHERE m.person_id = s.person_id AND b.day = s.start_date) AS automatic
  FROM s),
firsts AS (
  SELECT person_id, start_date FROM s WHERE NOT EXISTS (
    SELECT 1 FROM s o WHERE o.person_id = s.person_id
      AND o.start_date < s.start_date AND o.end_date >= s.start_date)),
grouped AS (
  SELECT auto.*, (SELECT max(f.start_date) FROM firsts f
    WHERE f.person_id = auto.person_id AND f.start_date <= auto.start_date) AS first_day
  FROM auto)
SELECT person_id, first_day AS start_date, max(end_date) AS end_date, count(*) AS sanctions,
       count(*) FILTER (automatic) AS automatic, count(*) FILTER (NOT automatic) AS manual
FROM grouped GROUP BY person_id, first_day HAVING count(*) > 1
"""
