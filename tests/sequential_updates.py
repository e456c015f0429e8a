"""Brute-force update job: every booking_update row in seq order, in plain Python.

Used only to check the distributed job on small tables.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

WS = " \t\n\x0b\f\r"
STATUSES = {"active", "cancelled", "no_show", "completed"}


def plus_two_months(d: dt.date) -> dt.date:
    m = d.month + 2
    y = d.year + (m - 1) // 12
    m = (m - 1) % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def change(raw):
    if raw is None or raw == "":
        return None
    v = raw.strip(WS).lower()
    return v if v in STATUSES else None


def apply(tables: dict) -> dict:
    """Returns booking_id -> (status, attendees, new_sanctions) for touched bookings."""
    bookings = {b["booking_id"]: b for b in tables["booking"]}
    status = {k: (b["status"] or "active") for k, b in bookings.items()}
    members, flags = {}, {}
    for m in tables["booking_member"]:
        members.setdefault(m["booking_id"], set()).add(m["person_id"])
        flags[(m["booking_id"], m["person_id"])] = bool(m["attended"])
    existing = {(s["person_id"], s["start_date"]) for s in tables["sanction"]}
    seen, touched, candidates = set(), set(), set()
    for u in sorted(tables["booking_update"], key=lambda r: r["seq"]):
        if u["seq"] in seen:
            continue
        seen.add(u["seq"])
        b = u["booking_id"]
        if u["kind"] == "attendance":
            ids = [None if x is None else re.sub(r"[^0-9]", "", x) for x in (u["present"] or [])]
            if any(i is None or not 7 <= len(i) <= 8 for i in ids):
                continue
            if b not in bookings or not members.get(b) or any(i not in members[b] for i in ids):
                continue
            present = set(ids)
            for m in members[b]:
                flags[(b, m)] = m in present
            status[b] = "completed" if present else "no_show"
            if u["sanction_absent"] is not False:
                candidates |= {(m, bookings[b]["day"]) for m in members[b] - present}
            touched.add(b)
        elif u["kind"] == "status":
            new = change(u["status"])
            if new is None or b not in bookings:
                continue
            moving = new == "no_show" and status[b] != "no_show"
            if moving and not members.get(b):
                continue
            if moving:
                candidates |= {(m, bookings[b]["day"]) for m in members[b]}
            status[b] = new
            touched.add(b)
    added = candidates - existing
    out = {}
    for b in touched:
        ms = members.get(b, set())
        day = bookings[b]["day"]
        out[b] = (
            status[b],
            sum(1 for m in ms if flags.get((b, m))),
            sum(1 for m in ms if (m, day) in added),
        )
    return out

