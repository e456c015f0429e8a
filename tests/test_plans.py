"""Physical plans: filters and columns reach the scan; fixed catalogues are broadcast."""

import datetime as dt

from conftest import data_dir
from roomwise.operators import lookups, reports
from roomwise.operators.common import spread
from roomwise.operators.id_ranges import merge_ids
from roomwise.plans import updates
from roomwise.plans.admission import Admission, Prepared
from roomwise.sources import load_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_columns_reach_the_scan(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    p = plan(reports.top_rooms(t, date_from="2025-01-01", date_to="2025-03-31"))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2025-01-01)" in p
    assert "ReadSchema: struct<room:string,building:string,day:date,status:string>" in p


def test_top_k_is_taken_ordered(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    assert "TakeOrderedAndProject" in plan(reports.top_rooms(t))


def test_slot_catalogue_is_broadcast(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    p = plan(reports.top_slots(t))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_aggregation_is_partial_before_shuffle(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    p = plan(reports.usage_by_role(t))
    assert "partial_count" in p


def test_updates_broadcast_no_growing_table(spark):
    """Their files are small for their rows, so that a size limit on files would not hold them back."""
    t = load_tables(spark, data_dir("sf0.01"))
    assert "BroadcastExchange" not in plan(updates.judged_updates(t, ("attendance",)))


def test_members_are_dealt_by_their_number(spark):
    """A task's share of the memberships stays the same when the table grows."""
    assert spread(spark.range(100), "id", rows=5).rdd.getNumPartitions() == 20
    t = load_tables(spark, data_dir("sf0.01"))
    assert "REPARTITION_BY_NUM" in plan(lookups.sanction_overlap_report(t))


def test_accepted_requests_are_joined_once(spark):
    """Bookings and members both come from one stored table of accepted requests."""
    day, sent = dt.date(2030, 1, 11), dt.datetime(2030, 1, 1)
    asked = [(1, sent, day, 2, 7, "active", [112345678], None), (2, sent, day, 2, 7, "active", [112345679], None)]
    requests = spark.createDataFrame(
        asked,
        "request_id long, received_at timestamp, day date, slot_id int, place long, status string, "
        "people array<int>, stateless_reason string",
    )
    places = spark.createDataFrame([(7, "A", "North")], "place long, room string, building string")
    decisions = spark.createDataFrame(
        [(1, "accepted", 9), (2, "slot_taken", None)], "request_id long, decision string, booking_id long"
    )
    done = Admission(decisions, decisions, 1, [], Prepared(requests, places, requests, requests))
    assert [tuple(r) for r in done.bookings.collect()] == [(9, "A", "North", day, 2, "active")]
    assert [tuple(r) for r in done.members.collect()] == [("12345678", 9, sent, False)]
    assert "Join" not in plan(done.bookings) + plan(done.members)
    kept = {r.request_id: (r.decision, r.room, r.members) for r in done.by_week().collect()}
    assert kept == {1: ("accepted", "A", ["12345678"]), 2: ("slot_taken", None, None)}


def test_ids_are_shuffled_once_to_merge_them(spark):
    ranges = spark.range(100).selectExpr("id AS first", "id AS last")
    assert plan(merge_ids(ranges)).count("Exchange") == 1
