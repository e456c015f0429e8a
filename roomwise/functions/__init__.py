"""Column expressions shared by the jobs: all JVM-side built-ins, no Python UDFs."""

from roomwise.functions.columns import (
    clean_id,
    clean_id_list,
    digits,
    half_up,
    in_range,
    iso_week,
    name_key,
    occupying,
    parse_seconds,
    seconds_to_hhmm,
    seconds_to_hhmmss,
    status_for_change,
    status_for_create,
    status_or_active,
    trim_ws,
    valid_person_id,
)

__all__ = [
    "clean_id",
    "clean_id_list",
    "digits",
    "half_up",
    "in_range",
    "iso_week",
    "name_key",
    "occupying",
    "parse_seconds",
    "seconds_to_hhmm",
    "seconds_to_hhmmss",
    "status_for_change",
    "status_for_create",
    "status_or_active",
    "trim_ws",
    "valid_person_id",
]
