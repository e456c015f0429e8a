"""Constraint checks of the stored model as one violations table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.functions import parse_seconds
from roomwise.model import LEVELS, MAX_LENGTHS, PERSON_TYPES, ROLES, ROOM_TYPES, STATUSES, Tables

PRIMARY_KEYS = {
    "faculty": ["faculty_id"],
    "program": ["program"],
    "building": ["building"],
    "room": ["room", "building"],
    "slot": ["slot_id"],
    "participant": ["person_id"],
    "enrollment": ["enrollment_id"],
    "booking": ["booking_id"],
    "booking_member": ["person_id", "booking_id"],
    "sanction": ["person_id", "start_date"],
}

# (table, columns, referenced table, referenced columns)
FOREIGN_KEYS = [
    ("program", ["faculty_id"], "faculty", ["faculty_id"]),
    ("room", ["building"], "building", ["building"]),
    ("enrollment", ["person_id"], "participant", ["person_id"]),
    ("enrollment", ["program"], "program", ["program"]),
    ("booking", ["room", "building"], "room", ["room", "building"]),
    ("booking", ["slot_id"], "slot", ["slot_id"]),
    ("booking_member", ["person_id"], "participant", ["person_id"]),
    ("booking_member", ["booking_id"], "booking", ["booking_id"]),
    ("sanction", ["person_id"], "participant", ["person_id"]),
]

ENUMS = [
    ("booking", "status", STATUSES),
    ("room", "room_type", ROOM_TYPES),
    ("participant", "person_type", PERSON_TYPES),
    ("enrollment", "role", ROLES),
    ("program", "level", LEVELS),
]

TABLES = list(PRIMARY_KEYS)


def _row(table: str, rule: str, cols: list[str], n: F.Column) -> list:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            F.lit(",".join(cols)).alias("column_list"), n.cast("long").alias("violations")]


def _repeats(df: DataFrame, table: str, rule: str, key: list[F.Column], names: list[str]) -> DataFrame:
    """Rows sharing a key that occurs more than once (every such row counts)."""
    g = df.groupBy(*key).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
    return g.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v")).select(*_row(table, rule, names, F.col("v")))


def row_rules(table: str, columns: list[str]) -> list[tuple[str, list[str], F.Column]]:
    """The not_null, check, enum and length rules of a table: kind, columns, and whether a row breaks it."""
    flags: list[tuple[str, list[str], F.Column]] = []
    for c in columns:
        flags.append(("not_null", [c], F.col(c).isNull()))
    if table == "room":
        flags.append(("check", ["capacity"], F.col("capacity") <= 0))
    if table == "slot":
        a, b = parse_seconds("start_time"), parse_seconds("end_time")
        flags.append(("check", ["start_time", "end_time"], b <= a))
    if table == "sanction":
        flags.append(("check", ["start_date", "end_date"], F.col("end_date") <= F.col("start_date")))
    for t_, c, allowed in ENUMS:
        if t_ == table:
            flags.append(("enum", [c], F.col(c).isNotNull() & ~F.col(c).isin(*allowed)))
    for c, n in MAX_LENGTHS.get(table, {}).items():
        flags.append(("length", [c], F.length(c) > n))
    return flags


def _broken_rules(table: str, df: DataFrame) -> DataFrame:
    """Violations of a table's :func:`row_rules`, counted in a single scan."""
    flags = row_rules(table, df.columns)
    agg = df.agg(*[F.count_if(F.coalesce(f, F.lit(False))).alias(f"_{i}") for i, (_, _, f) in enumerate(flags)])
    rows = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"), F.lit(",".join(cols)).alias("column_list"),
                F.col(f"_{i}").alias("violations"),
            )
            for i, (rule, cols, _) in enumerate(flags)
        ]
    )
    return agg.select(F.lit(table).alias("table_name"), F.inline(rows)).select(
        "table_name", "rule", "column_list", F.col("violations").cast("long")
    )


def check_constraints(t: Tables) -> DataFrame:
    """Every key, uniqueness, reference, not-null, check, enum and length violation."""
    frames = {table: getattr(t, table) for table in TABLES}
    parts: list[DataFrame] = []
    for table, key in PRIMARY_KEYS.items():
        parts.append(_repeats(frames[table], table, "primary_key", [F.col(k) for k in key], key))
    parts.append(
        _repeats(t.booking, "booking", "unique", [F.col(c) for c in ["room", "building", "day", "slot_id"]],
                 ["room", "building", "day", "slot_id"])
    )
    parts.append(
        _repeats(t.participant.filter(F.col("email").isNotNull()), "participant", "unique",
                 [F.lower("email")], ["email"])
    )
    for table, cols, ref, ref_cols in FOREIGN_KEYS:
        src = frames[table].filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        target = frames[ref].select(*[F.col(r).alias(c) for r, c in zip(ref_cols, cols)]).distinct()
        n = src.join(target, cols, "left_anti").agg(F.count("*").alias("v"))
        parts.append(n.select(*_row(table, "foreign_key", cols, F.col("v"))))
    for table in TABLES:
        parts.append(_broken_rules(table, frames[table]))
    return reduce(DataFrame.unionByName, parts).filter(F.col("violations") > 0)


def _constraints_sql() -> str:
    """Reference SQL (DuckDB) listing the same violations, one SELECT per rule."""
    from roomwise.model import SCHEMAS

    def row(table, rule, cols, expr):
        return f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{','.join(cols)}' AS column_list, ({expr})::BIGINT AS violations"

    parts = []
    for table, key in PRIMARY_KEYS.items():
        k = ", ".join(key)
        parts.append(row(table, "primary_key", key,
                         f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} GROUP BY {k} HAVING count(*) > 1)"))
    parts.append(row("booking", "unique", ["room", "building", "day", "slot_id"],
                     "SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM booking "
                     "GROUP BY room, building, day, slot_id HAVING count(*) > 1)"))
    parts.append(row("participant", "unique", ["email"],
                     "SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM participant "
                     "WHERE email IS NOT NULL GROUP BY lower(email) HAVING count(*) > 1)"))
    for table, cols, ref, ref_cols in FOREIGN_KEYS:
        present = " AND ".join(f"s.{c} IS NOT NULL" for c in cols)
        match = " AND ".join(f"r.{rc} = s.{c}" for c, rc in zip(cols, ref_cols))
        parts.append(row(table, "foreign_key", cols,
                         f"SELECT count(*) FROM {table} s WHERE {present} "
                         f"AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE {match})"))
    secs = (
        "CASE WHEN regexp_matches({c}, '^\\s*\\d{{1,9}}\\s*:\\s*\\d{{1,9}}\\s*:\\s*\\d{{1,9}}\\s*$') "
        "AND split_part({c}, ':', 2)::INT <= 59 AND split_part({c}, ':', 3)::INT <= 59 "
        "THEN split_part({c}, ':', 1)::BIGINT * 3600 + split_part({c}, ':', 2)::INT * 60 "
        "+ split_part({c}, ':', 3)::INT END"
    )
    for table in TABLES:
        for name in [part.split()[0] for part in SCHEMAS[table].split(",")]:
            parts.append(row(table, "not_null", [name], f"SELECT count(*) FROM {table} WHERE {name} IS NULL"))
        if table == "room":
            parts.append(row(table, "check", ["capacity"], "SELECT count(*) FROM room WHERE capacity <= 0"))
        if table == "slot":
            a, b = secs.format(c="start_time"), secs.format(c="end_time")
            parts.append(row(table, "check", ["start_time", "end_time"],
                             f"SELECT count(*) FROM slot WHERE ({b}) <= ({a})"))
        if table == "sanction":
            parts.append(row(table, "check", ["start_date", "end_date"],
                             "SELECT count(*) FROM sanction WHERE end_date <= start_date"))
        for t_, c, allowed in ENUMS:
            if t_ == table:
                values = ", ".join(f"'{v}'" for v in allowed)
                parts.append(row(table, "enum", [c],
                                 f"SELECT count(*) FROM {table} WHERE {c} IS NOT NULL AND {c} NOT IN ({values})"))
        for c, n in MAX_LENGTHS.get(table, {}).items():
            parts.append(row(table, "length", [c], f"SELECT count(*) FROM {table} WHERE length({c}) > {n}"))
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE violations > 0"


CHECK_CONSTRAINTS_SQL = _constraints_sql()
