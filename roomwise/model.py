"""Declared schemas, enumerations and the table bundle of the booking model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Declared schema of every stored table and input feed, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "faculty": "faculty_id INT, faculty STRING",
    "program": "program STRING, faculty_id INT, level STRING",
    "building": "building STRING, address STRING, department STRING",
    "room": "room STRING, building STRING, capacity INT, room_type STRING",
    "slot": "slot_id INT, start_time STRING, end_time STRING",
    "participant": (
        "person_id STRING, first_name STRING, last_name STRING, email STRING, "
        "person_type STRING, is_admin BOOLEAN"
    ),
    "enrollment": "enrollment_id BIGINT, person_id STRING, program STRING, role STRING",
    "booking": (
        "booking_id BIGINT, room STRING, building STRING, day DATE, slot_id INT, status STRING"
    ),
    "booking_member": (
        "person_id STRING, booking_id BIGINT, requested_at TIMESTAMP_NTZ, attended BOOLEAN"
    ),
    "sanction": "person_id STRING, start_date DATE, end_date DATE",
    "booking_request": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, room STRING, building STRING, "
        "day DATE, slot_id INT, members_text STRING, status STRING"
    ),
    "booking_update": (
        "seq BIGINT, booking_id BIGINT, kind STRING, status STRING, present ARRAY<STRING>, "
        "sanction_absent BOOLEAN, sent_at TIMESTAMP_NTZ"
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def schema_of(name: str) -> StructType:
    """The declared StructType of a table."""
    return StructType.fromDDL(SCHEMAS[name])


# Enumerations of the model.
STATUSES = ("active", "cancelled", "no_show", "completed")
OCCUPYING = ("active", "completed", "no_show")
ROOM_TYPES = ("open", "postgrad", "teacher")
PERSON_TYPES = ("student", "teacher", "postgrad")
ROLES = ("student", "teacher")
LEVELS = ("degree", "postgrad")

# Declared maximum text lengths.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "faculty": {"faculty": 120},
    "program": {"program": 120},
    "building": {"building": 80, "address": 200, "department": 80},
    "room": {"room": 80, "building": 80},
    "participant": {"person_id": 20, "first_name": 80, "last_name": 80, "email": 120},
    "enrollment": {"person_id": 20, "program": 120},
    "booking": {"room": 80, "building": 80},
    "booking_member": {"person_id": 20},
    "sanction": {"person_id": 20},
}


@dataclass(frozen=True)
class Policy:
    """Constants of the booking rules."""

    daily_seconds: int = 7200
    weekly_bookings: int = 3
    sanction_months: int = 2
    open_from: int = 8 * 3600
    open_until: int = 23 * 3600
    slot_seconds: int = 3600
    daily_scope: str = "room"


class Tables:
    """The stored model plus the two input feeds, as DataFrames.

    Frames are given directly or read on first use through ``loader(name)``, so a
    job only scans the tables it touches.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._frames = dict(frames)
        self._loader = loader

    def __getattr__(self, name: str) -> DataFrame | None:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._loader is None:
                return None
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def with_(self, **frames: DataFrame) -> "Tables":
        return Tables(self._loader, **{**self._frames, **frames})

    def items(self):
        for name in TABLE_NAMES:
            df = getattr(self, name)
            if df is not None:
                yield name, df
