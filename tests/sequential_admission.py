"""Brute-force admission: one request at a time, in request_id order, in plain Python.

Used only to check the distributed job on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

WS = " \t\n\x0b\f\r"
STATUSES = {"active", "cancelled", "no_show", "completed"}
OCC = {"active", "completed", "no_show"}


def key(s: str) -> str:
    s = s.rstrip(WS)
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return s.lower()


def secs(text):
    m = re.fullmatch(r"\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*", text or "")
    if not m:
        return None
    h, mi, s = (int(x) for x in m.groups())
    if mi > 59 or s > 59:
        return None
    return h * 3600 + mi * 60 + s


def parse_members(text):
    toks = [t.strip(WS) for t in (text or "").split(",")]
    toks = [t for t in toks if t != ""]
    ids = [re.sub(r"[^0-9]", "", t) for t in toks]
    if not ids or any(not 7 <= len(i) <= 8 for i in ids):
        return None
    return ids


def norm_status(raw):
    if raw is None or raw == "":
        return "active"
    v = raw.strip(WS).lower()
    return v if v in STATUSES else None


def monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def admit(tables: dict) -> dict:
    """tables: name -> list of dict rows. Returns request_id -> (decision, booking_id)."""
    rooms = {}
    for r in tables["room"]:
        rooms.setdefault((key(r["room"]), key(r["building"])), r)
    slot_len = {}
    for s in tables["slot"]:
        a, b = secs(s["start_time"]), secs(s["end_time"])
        slot_len[s["slot_id"]] = None if a is None or b is None else b - a
    people = {p["person_id"]: p for p in tables["participant"]}
    pg = {p["program"] for p in tables["program"] if p["level"] == "postgrad"}
    teaches, studies = set(), set()
    for e in tables["enrollment"]:
        if e["program"] in pg:
            (teaches if e["role"] == "teacher" else studies if e["role"] == "student" else set()).add(
                e["person_id"]
            )
    sanctions = {}
    for s in tables["sanction"]:
        sanctions.setdefault(s["person_id"], []).append((s["start_date"], s["end_date"]))
    bookings = {b["booking_id"]: b for b in tables["booking"]}
    room_type = {(r["room"], r["building"]): r["room_type"] for r in tables["room"]}
    members = {}
    for m in tables["booking_member"]:
        members.setdefault(m["booking_id"], set()).add(m["person_id"])
    held = {(b["room"], b["building"], b["day"], b["slot_id"]) for b in tables["booking"]}
    daily, weekly = {}, {}
    for bid, b in bookings.items():
        st = b["status"] or "active"
        for p in members.get(bid, ()):
            if st in OCC and slot_len.get(b["slot_id"]) is not None:
                k = (p, b["day"], b["room"], b["building"])
                daily[k] = daily.get(k, 0) + slot_len[b["slot_id"]]
            if st == "active" and room_type.get((b["room"], b["building"])) == "open":
                k = (p, monday(b["day"]))
                weekly[k] = weekly.get(k, 0) + 1
    next_id = max(bookings, default=0)
    seen, out = set(), {}
    for r in sorted(tables["booking_request"], key=lambda x: x["request_id"]):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        ids = parse_members(r["members_text"])
        room = rooms.get((key(r["room"]), key(r["building"])))
        length = slot_len.get(r["slot_id"]) if r["slot_id"] is not None else None
        status = norm_status(r["status"])
        reason = None
        if ids is None:
            reason = "invalid_members"
        elif room is None:
            reason = "room_not_found"
        elif r["slot_id"] is None or r["slot_id"] not in slot_len:
            reason = "slot_not_found"
        elif status is None:
            reason = "invalid_status"
        elif any(i not in people for i in ids):
            reason = "member_not_found"
        else:
            rt = room["room_type"]

            def ok(i):
                pt = people[i]["person_type"] or "student"
                if rt == "postgrad":
                    return pt == "postgrad" or i in teaches or i in studies
                if rt == "teacher":
                    return pt == "teacher" or i in teaches
                return True

            day = r["day"]
            if not all(ok(i) for i in ids):
                reason = "not_eligible"
            elif len(ids) > room["capacity"]:
                reason = "over_capacity"
            elif len(set(ids)) < len(ids):
                reason = "duplicate_member"
            elif status == "active" and any(
                s <= day <= e for i in ids for s, e in sanctions.get(i, ())
            ):
                reason = "sanctioned"
            else:
                is_open = rt == "open"
                place = (room["room"], room["building"])
                if status == "active" and is_open:
                    for i in ids:
                        if daily.get((i, day) + place, 0) + length > 7200:
                            reason = "daily_limit"
                            break
                        if weekly.get((i, monday(day)), 0) >= 3:
                            reason = "weekly_limit"
                            break
                if reason is None and place + (day, r["slot_id"]) in held:
                    reason = "slot_taken"
                if reason is None:
                    held.add(place + (day, r["slot_id"]))
                    for i in ids:
                        if is_open and status in OCC:
                            k = (i, day) + place
                            daily[k] = daily.get(k, 0) + length
                        if is_open and status == "active":
                            k = (i, monday(day))
                            weekly[k] = weekly.get(k, 0) + 1
        if reason is None:
            next_id += 1
            out[r["request_id"]] = ("accepted", next_id)
        else:
            out[r["request_id"]] = (reason, None)
    return out
