"""Admission of a batch of booking requests, decided in request_id order.

A request is checked, in this order, for: invalid_members, room_not_found,
slot_not_found, invalid_status, member_not_found, not_eligible, over_capacity,
duplicate_member, sanctioned, then for each member in list order daily_limit
before weekly_limit, and last slot_taken. An accepted request holds its slot,
adds its hours to the day (if occupying) and counts toward the ISO week (if
active), so it can make later requests fail.

The first nine rules depend on the stored tables only and are joins. The last
three depend on which earlier requests were accepted. A request for a slot that a stored
booking holds is refused at once. Members whose day and week stay within the limits even
if every request were accepted meet them for certain, and are left out from then on (see
:func:`tight_rows`). The rest is settled by repeated distributed passes instead of one
sequential scan:

* every undecided request is judged twice, against the usage of the earlier
  requests already accepted (a lower bound) and against the usage of the earlier
  requests accepted or still undecided (an upper bound);
* a request failing the lower bound is rejected for certain, one passing the
  upper bound is accepted for certain, the rest wait for the next pass.

The earliest undecided request always sees equal bounds, so each pass decides at
least one request, and the first decides almost all. Requests that still wait for each
other are chains: each group that shares slots, days or weeks is decided in order by
one task (see :func:`settle_chains`). Only a group too large for that is left to
further passes, which cut it up. The usage
sums are prefix sums per slot, per (person, day, room) and per (person, week),
computed in request-id chunks so that even a key holding a large share of all
requests is spread over many tasks. Once the accepted set is
final, every rejected request gets its first failing rule from the exact usage.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomwise.functions import iso_week, occupying, status_or_active
from roomwise.model import OCCUPYING, Policy, Tables
from roomwise.operators.components import connected_components
from roomwise.operators.common import number_rows, prefix_sums, slot_seconds
from roomwise.operators.checks import parsed_requests, participant_roles, qualifies
from roomwise.sources.snapshot import materialize

SLOT_KEY = ["room", "building", "day", "slot_id"]

# A group with more events than this does not go to one task.
GROUP_EVENTS = 200_000

# Reasons decided by the stored tables alone, in order of precedence.
STATELESS_REASONS = (
    "invalid_members",
    "room_not_found",
    "slot_not_found",
    "invalid_status",
    "member_not_found",
    "not_eligible",
    "over_capacity",
    "duplicate_member",
    "sanctioned",
)


@dataclass
class Prepared:
    """What admission needs of the tables, whatever the policy.

    requests: every distinct request with its ``stateless_reason``. Numbers stand for its room
    (``place``) and members (``people``), since these rows are shuffled several times.
    places: a number for each room, by which the passes know it.
    asked: the requests without such a reason, and whether a stored booking holds their slot.
    used: person, day, week, place, secs and active for each member of an occupying stored
    booking in an open room, in the weeks that requests ask for.
    """

    requests: DataFrame
    places: DataFrame
    asked: DataFrame
    used: DataFrame


@dataclass
class Admission:
    """Result of :func:`admit`.

    decisions: request_id, decision, booking_id (one row per distinct request).
    won: the accepted requests with the names of their room and members, written once when asked for.
    bookings / members: the rows to append to booking and booking_member.
    rejects: request_id, reason for refused requests.
    rounds: number of passes used to settle the order-dependent rules.
    undecided: undecided requests before each pass.
    ready: the parsed requests and what else the policy does not change.
    """

    decisions: DataFrame
    rejects: DataFrame
    rounds: int
    undecided: list[int]
    ready: Prepared

    @cached_property
    def won(self) -> DataFrame:
        accepted = self.decisions.filter(F.col("decision") == "accepted")
        asked = self.ready.requests.filter(F.col("stateless_reason").isNull())
        return _cut(with_names(accepted.join(asked, "request_id"), self.ready))

    @property
    def bookings(self) -> DataFrame:
        return stored_rows(self.won)[0]

    @property
    def members(self) -> DataFrame:
        return stored_rows(self.won)[1]

    def by_week(self) -> DataFrame:
        """Every decision with its ISO week and, if accepted, what its booking and members need."""
        rows = with_names(self.decisions.join(self.ready.requests, "request_id"), self.ready)
        details = ("received_at", "room", "building", "day", "slot_id", "status", "members")
        return rows.select(
            iso_week("day").alias("week"),
            "request_id",
            "decision",
            *[F.when(F.col("decision") == "accepted", F.col(c)).alias(c) for c in details],
        )


def _cut(df: DataFrame) -> DataFrame:
    """Materialize once into the shared checkpoint folder and cut the lineage."""
    return materialize(df, "admission")


def person_number(person_id: str) -> Column:
    """A person's ID as an int, null if it is not 7 or 8 digits. A leading 1 keeps its zeros."""
    digits = F.when(F.col(person_id).rlike(r"\A[0-9]{7,8}\z"), F.concat(F.lit("1"), person_id))
    return digits.try_cast("int")


def stateless_reasons(t: Tables, req: DataFrame, named: DataFrame) -> DataFrame:
    """Add ``stateless_reason``: the first failing stateless rule, null for a candidate.

    Each distinct member is looked up once for all rules about people, and only those that
    break one are gathered by request. Members come from ``named``, the same requests, which may
    repeat: ``req`` is dealt by request already and is not shuffled again.
    """
    early = (
        F.when(F.col("people").isNull(), F.lit("invalid_members"))
        .when(F.col("place").isNull(), F.lit("room_not_found"))
        .when(~F.col("slot_found"), F.lit("slot_not_found"))
        .when(F.col("status").isNull(), F.lit("invalid_status"))
    )
    named = named.filter(early.isNull()).select(
        "request_id",
        "room_type",
        F.when(F.col("status") == "active", F.col("day")).alias("active_day"),
        F.explode(F.array_distinct("people")).alias("person"),
    )
    sanctions = t.sanction.groupBy("person_id").agg(F.collect_list(F.struct("start_date", "end_date")).alias("sanctions"))
    people = (
        t.participant.select("person_id", "person_type")
        .join(participant_roles(t), "person_id")
        .join(sanctions, "person_id", "left")
        .withColumn("person", person_number("person_id"))
        .drop("person_id")
    )
    allowed = qualifies(*[F.col(c) for c in ("room_type", "person_type", "teaches_postgrad", "studies_postgrad")])
    day = F.col("active_day")
    breaks = (
        F.when(F.col("teaches_postgrad").isNull(), 1)
        .when(~allowed, 2)
        .when(F.exists("sanctions", lambda s: (s["start_date"] <= day) & (day <= s["end_date"])), 3)
    )
    broken = (
        named.join(people, "person", "left")
        .select("request_id", breaks.alias("broken"))
        .filter(F.col("broken").isNotNull())
        .groupBy("request_id")
        .agg(F.min("broken").alias("broken"))
    )
    reason = (
        early.when(F.col("broken") == 1, F.lit("member_not_found"))
        .when(F.col("broken") == 2, F.lit("not_eligible"))
        .when(F.size("people") > F.col("capacity"), F.lit("over_capacity"))
        .when(F.size(F.array_distinct("people")) < F.size("people"), F.lit("duplicate_member"))
        .when(F.col("broken") == 3, F.lit("sanctioned"))
    )
    return req.join(broken, "request_id", "left").withColumn("stateless_reason", reason).drop("broken")


def prepare(t: Tables) -> Prepared:
    """Judge the rules that no policy changes, and number rooms and people for the passes."""
    places = _cut(t.room.select("room", "building").distinct().withColumn("place", F.monotonically_increasing_id()))
    named = places.withColumnsRenamed({"room": "stored_room", "building": "stored_building"})

    def numbered(repeats: bool) -> DataFrame:
        parsed = parsed_requests(t, extra=["received_at"], repeats=repeats)
        return parsed.join(named, ["stored_room", "stored_building"], "left").select(
            "request_id",
            "received_at",
            "day",
            "slot_id",
            "slot_found",
            "slot_seconds",
            "place",
            "capacity",
            "room_type",
            "status",
            F.transform("members", lambda m: F.concat(F.lit("1"), m).cast("int")).alias("people"),
        )

    requests = _cut(stateless_reasons(t, numbered(repeats=False), numbered(repeats=True)))
    cand = requests.filter(F.col("stateless_reason").isNull())
    skey = ["place", "day", "slot_id"]
    held = t.booking.join(places, ["room", "building"]).select(*skey).distinct().withColumn("held", F.lit(True))
    asked = cand.select(
        "request_id",
        *skey,
        F.col("slot_seconds").alias("secs"),
        "status",
        (F.col("room_type") == "open").alias("is_open"),
        "people",
    )
    asked = asked.join(held, skey, "left").withColumn("held", F.coalesce("held", F.lit(False)))
    weeks = cand.select(iso_week("day").alias("week")).distinct()
    open_places = t.room.filter(F.col("room_type") == "open").select("room", "building").distinct().join(places, ["room", "building"])
    booked = (
        t.booking.filter(occupying("status"))
        .withColumn("week", iso_week("day"))
        .join(F.broadcast(weeks), "week", "left_semi")
        .join(open_places, ["room", "building"])
        .join(F.broadcast(slot_seconds(t).select("slot_id", "seconds")), "slot_id", "left")
        .select(
            "booking_id",
            "day",
            "week",
            "place",
            F.coalesce("seconds", F.lit(0)).alias("secs"),
            (status_or_active("status") == "active").cast("int").alias("active"),
        )
    )
    seated = t.booking_member.select("booking_id", person_number("person_id").alias("person"))
    used = seated.filter(F.col("person").isNotNull()).join(booked, "booking_id").dropDuplicates(["booking_id", "person"])
    return Prepared(requests, places, _cut(asked), _cut(used.drop("booking_id")))


def _daily_key(policy: Policy, person: str, *room: str) -> list[str]:
    return [person, "day"] if policy.daily_scope == "all_open" else [person, "day", *room]


def tight_rows(ready: Prepared, policy: Policy) -> DataFrame:
    """One row per request and member whose day or week could break a limit.

    ``base_secs`` and ``base_week`` are what stored bookings use of the member's day and week.
    ``day_tight`` and ``week_tight`` tell which limit would break if every request that can still
    be accepted were. Days lie inside weeks, so that one shuffle by person and week serves both.
    """
    active_open = F.col("is_open") & (F.col("status") == "active")
    gives = ~F.col("held") & F.col("is_open")
    asked = ready.asked.filter(F.col("is_open") & F.col("status").isin(*OCCUPYING)).select(
        "request_id",
        F.posexplode("people").alias("pos", "person"),
        "day",
        iso_week("day").alias("week"),
        "place",
        "secs",
        active_open.alias("checks"),
        "held",
        F.when(gives, F.col("secs")).otherwise(0).alias("add_secs"),
        F.when(gives & active_open, 1).otherwise(0).alias("add_week"),
    )
    used = ready.used.select(
        "person", "day", "week", "place", F.col("secs").alias("used_secs"), F.col("active").alias("used_week")
    )
    both = asked.unionByName(used, allowMissingColumns=True)
    week = Window.partitionBy("person", "week")
    day = Window.partitionBy("person", "week", "day", *([] if policy.daily_scope == "all_open" else ["place"]))

    def total(of: Column, over: Window) -> Column:
        return F.coalesce(F.sum(of).over(over), F.lit(0))

    # A request for a held slot adds nothing, but its own need counts when it is judged.
    refused = F.col("held") & F.col("checks")
    return (
        both.withColumn("base_week", total(F.col("used_week"), week))
        .withColumn("most", total(F.col("add_week"), week) + F.coalesce(F.max(refused.cast("int")).over(week), F.lit(0)))
        .withColumn("week_tight", F.col("base_week") + F.col("most") > policy.weekly_bookings)
        .withColumn("base_secs", total(F.col("used_secs"), day))
        .withColumn(
            "most",
            total(F.greatest("add_secs", F.lit(0)), day)
            + F.coalesce(F.max(F.when(refused, F.col("secs"))).over(day), F.lit(0)),
        )
        .withColumn("day_tight", F.col("base_secs") + F.col("most") > policy.daily_seconds)
        .filter(F.col("request_id").isNotNull() & (F.col("day_tight") | F.col("week_tight")))
        .drop("most", "used_secs", "used_week")
    )


def admit(
    t: Tables,
    policy: Policy = Policy(),
    max_passes: int | None = None,
    span: int = 1 << 20,
    ready: Prepared | None = None,
) -> Admission:
    """Decide every distinct booking request of ``t.booking_request`` in request_id order.

    ``ready`` is what :func:`prepare` returns, if it is known already.
    Running sums are split into request-id chunks ``span`` wide.
    """
    spark = t.booking.sparkSession
    ready = prepare(t) if ready is None else ready
    skey = ["place", "day", "slot_id"]
    slots = ready.asked.filter(~F.col("held")).select("request_id", *skey)
    rows = _cut(tight_rows(ready, policy))

    limit_s, limit_w = policy.daily_seconds, policy.weekly_bookings
    dkey = _daily_key(policy, "person", "place")
    wkey = ["person", "week"]

    def broken_limits(days: DataFrame, weeks: DataFrame) -> DataFrame:
        """Requests not sure to meet their limits: whether they break one for certain, and the first.

        Both tables are the rows of a kind of limit with the ``state`` of their request.
        """
        acc, alive = F.col("state") == "A", F.col("state") != "R"
        d = prefix_sums(
            days,
            dkey,
            {"lo": F.when(acc, F.col("add_secs")), "hi": F.when(alive, F.col("add_secs"))},
            span,
        ).filter(F.col("checks")).select(
            "request_id",
            (F.col("base_secs") + F.col("lo") + F.col("secs") > limit_s).alias("fail"),
            (F.col("base_secs") + F.col("hi") + F.col("secs") <= limit_s).alias("pass"),
            F.struct(F.col("pos"), F.lit(0).alias("rule")).alias("at"),
        )
        w = prefix_sums(
            weeks,
            wkey,
            {"lo": F.when(acc, F.col("add_week")), "hi": F.when(alive, F.col("add_week"))},
            span,
        ).filter(F.col("checks")).select(
            "request_id",
            (F.col("base_week") + F.col("lo") >= limit_w).alias("fail"),
            (F.col("base_week") + F.col("hi") < limit_w).alias("pass"),
            F.struct(F.col("pos"), F.lit(1).alias("rule")).alias("at"),
        )
        return d.unionByName(w).filter(F.col("fail") | ~F.col("pass")).groupBy("request_id").agg(
            F.bool_or("fail").alias("l_fail"),
            F.min(F.when(F.col("fail"), F.col("at"))).alias("first"),
        )

    def judge(state: DataFrame, first: bool) -> DataFrame:
        """Sure-fail and sure-pass flags of every undecided request.

        Usage before a request counts accepted requests (lower bound) and accepted or
        undecided ones (upper bound); rejected requests add nothing. Only keys that still hold an
        undecided request are windowed: a slot holds one accepted request at most and a
        person-week a few, so the windowed rows shrink with the undecided set. In the first pass
        every request is undecided, so that no state is looked up.
        """
        acc = F.col("state") == "A"

        def scope(df: DataFrame, keys: list[str]) -> DataFrame:
            if first:
                return df.withColumn("state", F.lit("U"))
            df = df.join(state, "request_id").filter(F.col("state") != "R")
            hot = df.filter(F.col("state") == "U").select(*keys).distinct()
            return df.join(hot, keys, "left_semi")

        open_rows = rows.filter(~F.col("held"))
        limits = broken_limits(scope(open_rows.filter("day_tight"), dkey), scope(open_rows.filter("week_tight"), wkey))
        # An earlier undecided request sure to meet its limits either wins the slot or
        # loses it to an even earlier holder: the slot is gone for later requests.
        # One sure to break a limit never holds it.
        sl = scope(slots, skey).join(limits.withColumn("l_pass", F.lit(False)), "request_id", "left")
        sl = sl.withColumns({"l_fail": F.coalesce("l_fail", F.lit(False)), "l_pass": F.coalesce("l_pass", F.lit(True))})
        undecided = F.col("state") == "U"
        takes = acc | (undecided & F.col("l_pass"))
        may_take = acc | (undecided & ~F.col("l_fail"))
        return prefix_sums(
            sl.drop("first"),
            skey,
            {"taken": F.when(takes, 1).otherwise(0), "maybe": F.when(may_take, 1).otherwise(0)},
            span,
        ).filter(undecided).select(
            "request_id",
            (F.col("l_fail") | (F.col("taken") > 0)).alias("fail"),
            (F.col("l_pass") & (F.col("maybe") == 0)).alias("pass"),
        )

    def changed(state: DataFrame, verdict: DataFrame) -> DataFrame:
        """``state`` with the undecided requests as ``verdict`` (request_id, fail, pass) has them."""
        return _cut(
            state.join(verdict.select("request_id", "fail", "pass"), "request_id", "left").select(
                "request_id",
                F.when(F.col("state") != "U", F.col("state"))
                .when(F.col("fail"), F.lit("R"))
                .when(F.col("pass"), F.lit("A"))
                .otherwise(F.lit("U"))
                .alias("state"),
            )
        )

    def events(state: DataFrame) -> DataFrame:
        """What accepted and undecided requests add to every key that an undecided one depends on.

        ``room_left`` is what the key still holds before any request: seconds, bookings, or the slot.
        """
        alive = state.filter(F.col("state") != "R")
        open_rows = rows.filter(~F.col("held"))
        kinds = {
            "day": (open_rows.filter("day_tight"), dkey, "add_secs", F.lit(limit_s) - F.col("base_secs"), F.col("secs")),
            "week": (open_rows.filter("week_tight"), wkey, "add_week", F.lit(limit_w) - F.col("base_week"), F.lit(1)),
            "slot": (slots.withColumn("checks", F.lit(True)), skey, None, F.lit(1), F.lit(1)),
        }
        found = []
        for kind, (df, keys, adds, left, needs) in kinds.items():
            own = df.join(alive, "request_id").select(
                "request_id",
                "state",
                F.to_json(F.struct(F.lit(kind).alias("kind"), *keys)).alias("key"),
                "checks",
                (F.lit(1) if adds is None else F.col(adds)).cast("long").alias("adds"),
                left.cast("long").alias("room_left"),
                needs.cast("long").alias("needs"),
            )
            found.append(own.join(own.filter("state = 'U'").select("key").distinct(), "key", "left_semi"))
        return reduce(DataFrame.unionByName, found)

    state = _cut(ready.asked.select("request_id", F.when(F.col("held"), "R").otherwise("U").alias("state")))
    rounds, trace = 0, []
    while True:
        undecided = state.filter(F.col("state") == "U").count()
        trace.append(undecided)
        if undecided == 0:
            break
        if max_passes is not None and rounds >= max_passes:
            raise RuntimeError(f"{undecided} requests still undecided after {rounds} passes")
        rounds += 1
        if rounds % 2 == 0:
            state = changed(state, settle_chains(events(state), GROUP_EVENTS))
        else:
            state = changed(state, judge(state, first=rounds == 1))

    # With the accepted set final, rejected requests get their first failing rule.
    known = rows.join(state, "request_id")
    final = broken_limits(known.filter("day_tight"), known.filter("week_tight")).select(
        "request_id",
        F.when(F.col("first.rule") == 0, F.lit("daily_limit"))
        .when(F.col("first.rule") == 1, F.lit("weekly_limit"))
        .alias("limit_reason"),
    )
    accepted = state.filter(F.col("state") == "A").select("request_id")
    ids = rank_accepted(spark, accepted, t.booking)
    decided = (
        ready.requests.select("request_id", "stateless_reason")
        .join(state, "request_id", "left")
        .join(final, "request_id", "left")
        .join(ids, "request_id", "left")
    )
    decision = (
        F.when(F.col("stateless_reason").isNotNull(), F.col("stateless_reason"))
        .when(F.col("state") == "A", F.lit("accepted"))
        .otherwise(F.coalesce("limit_reason", F.lit("slot_taken")))
    )
    decisions = _cut(
        decided.select(
            "request_id",
            decision.alias("decision"),
            F.when(F.col("state") == "A", F.col("booking_id")).alias("booking_id"),
        )
    )
    rejects = decisions.filter(F.col("decision") != "accepted").select(
        "request_id", F.col("decision").alias("reason")
    )
    return Admission(decisions, rejects, rounds, trace, ready)


def settle_chains(events: DataFrame, most: int) -> DataFrame:
    """Decide undecided requests that depend on each other, group by group, each in request_id order.

    ``events`` (request_id, state, key, checks, adds, room_left, needs) holds what every accepted
    and undecided request adds to the keys it touches. Undecided requests that share a key are in
    one group. Returns request_id, fail and pass; groups of more than ``most`` events are left out.
    """
    events = _cut(events)
    waiting = events.filter("state = 'U'")
    first = waiting.groupBy("key").agg(F.min("request_id").alias("first"))
    edges = waiting.join(first, "key").select(F.col("request_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(edges)
    keys = first.join(groups, F.col("first") == F.col("node"), "left")
    keys = keys.select("key", F.coalesce("component", "first").alias("component"))
    grouped = _cut(events.join(keys, "key"))
    fitting = grouped.groupBy("component").count().filter(F.col("count") <= most).select("component")

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        used: dict[str, int] = defaultdict(int)
        decided = []
        for request, own in groupby(rows.sort_values("request_id").itertuples(index=False), lambda r: r.request_id):
            own = list(own)
            fits = own[0].state == "A" or all(
                used[r.key] + r.needs <= r.room_left for r in own if r.checks
            )
            if fits:
                for r in own:
                    used[r.key] += r.adds
            if own[0].state == "U":
                decided.append((request, not fits, fits))
        return pd.DataFrame(decided, columns=["request_id", "fail", "pass"])

    return (
        grouped.join(fitting, "component")
        .groupBy("component")
        .applyInPandas(decide, "request_id long, fail boolean, pass boolean")
    )


def with_names(rows: DataFrame, ready: Prepared) -> DataFrame:
    """Add the names that the numbers of ``place`` and ``people`` stand for, after rows are joined."""
    members = F.transform("people", lambda p: F.substring(p.cast("string"), F.lit(2), F.lit(8)))
    return rows.join(ready.places, "place", "left").withColumn("members", members)


def stored_rows(won: DataFrame, *extra: str) -> tuple[DataFrame, DataFrame]:
    """booking and booking_member rows of accepted requests that have their booking_id.

    Members also get the columns ``extra`` of their request.
    """
    bookings = won.select("booking_id", "room", "building", "day", "slot_id", "status")
    new_members = won.select(
        F.explode("members").alias("person_id"),
        "booking_id",
        F.col("received_at").alias("requested_at"),
        F.lit(False).alias("attended"),
        *extra,
    )
    return bookings, new_members


def rank_accepted(spark: SparkSession, accepted: DataFrame, booking: DataFrame) -> DataFrame:
    """Add booking_id = max stored booking_id + rank of request_id among accepted requests.

    Ranks come from range-partition offsets (see :func:`number_rows`), so no single
    task sees every accepted request.
    """
    top = booking.agg(F.max("booking_id")).first()[0] or 0
    ranked = number_rows(accepted, "request_id", "_rank")
    return ranked.withColumn("booking_id", (F.lit(top) + F.col("_rank")).cast("long")).drop("_rank")
