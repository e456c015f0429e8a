"""Import of full database exports into a snapshot that breaks no constraint.

Tables are loaded parents before children. Each row gets the first outcome that fits:
``invalid`` (a value cannot be read, or breaks a rule of its own row), ``orphan`` (a row that
it refers to was not loaded), ``repeated`` (another row with its key was loaded) or ``loaded``.
Invalid and orphan rows go into a quarantine with their reason.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.functions import digits
from roomwise.model import schema_of
from roomwise.operators.common import number_rows
from roomwise.operators.quality import FOREIGN_KEYS, PRIMARY_KEYS, row_rules
from roomwise.sources.exports import TABLES, own_names, readable
from roomwise.sources.snapshot import Publication, materialize, new_run_dir

# What rows of one table may not share besides their primary key.
UNIQUE = {
    "participant": {"email": F.lower},
    "booking": dict.fromkeys(("room", "building", "day", "slot_id"), F.col),
}


def defaults(now: dt.datetime) -> dict[tuple[str, str], Column]:
    """What a null means, by table and column."""
    return {
        ("participant", "person_type"): F.lit("student"),
        ("participant", "is_admin"): F.lit(False),
        ("booking", "status"): F.lit("active"),
        ("booking_member", "requested_at"): F.lit(str(now)).cast("timestamp_ntz"),
        ("booking_member", "attended"): F.lit(False),
    }


def _reason(rule: str, columns: list[str]) -> Column:
    return F.lit(f"{rule}:{','.join(columns)}")


def judged_rows(table: str, exported: DataFrame, now: dt.datetime) -> DataFrame:
    """Rows of our types with defaults filled and IDs in digits, ``_reason`` if a row is invalid, and then
    ``_row``, its values as exported. ``_stored`` is a person's ID as exported."""
    given = defaults(now)
    # Enrollments get new IDs when they are loaded.
    columns = [c for c in schema_of(table).names if c != "enrollment_id"]
    values, unreadable = {}, []
    for c in columns:
        value = readable(table, c, F.col(c))
        unreadable.append(F.when(F.col(c).isNotNull() & value.isNull(), _reason("unreadable", [c])))
        default = given.get((table, c))
        values[c] = value if default is None else F.when(F.col(c).isNull(), default).otherwise(value)
        if c == "person_id":
            values[c] = digits(value)
    rows = exported.select(
        F.struct(*columns).alias("_exported"), *[v.alias(c) for c, v in values.items()], F.coalesce(*unreadable).alias("_bad")
    )
    broken = [F.when(rule, _reason(kind, cols)) for kind, cols, rule in row_rules(table, columns)]
    rows = rows.withColumn("_reason", F.coalesce("_bad", *broken))
    row = F.when(F.col("_reason").isNotNull(), F.to_json("_exported"))
    stored = [F.col("_exported.person_id").alias("_stored")] if table == "participant" else []
    return rows.select(*columns, "_reason", row.alias("_row"), *stored)


def _without_orphans(table: str, rows: DataFrame, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Gives rows that refer to a row that was not loaded that reference as ``_reason``, and ``_orphan``."""
    missing = []
    for i, (_, columns, parent, keys) in enumerate(k for k in FOREIGN_KEYS if k[0] == table):
        found = loaded[parent].select(*[F.col(k).alias(c) for k, c in zip(keys, columns, strict=True)])
        rows = rows.join(found.withColumn(f"_found{i}", F.lit(True)), columns, "left")
        missing.append(F.when(F.col(f"_found{i}").isNull(), _reason("foreign_key", columns)))
    orphan = F.when(F.col("_reason").isNull(), F.coalesce(*missing)) if missing else F.lit(None).cast("string")
    rows = rows.withColumn("_orphan", orphan).drop(*[f"_found{i}" for i in range(len(missing))])
    return rows.withColumn("_reason", F.coalesce("_reason", "_orphan"))


def _one_per_key(rows: DataFrame, keys: list[Column], order: list[Column]) -> DataFrame:
    """Of the rows that share ``keys``, the first by ``order``; tasks keep one row per key before the shuffle."""
    columns = rows.columns
    row = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], F.struct(*columns).alias("row"))
    return rows.groupBy(*keys).agg(F.min(row).alias("_first")).select("_first.row.*").select(*columns)


def _distinct_rows(table: str, rows: DataFrame) -> DataFrame:
    """The rows that are loaded of those with equal keys."""
    columns = schema_of(table).names
    if table == "enrollment":
        return number_rows(rows, "person_id", "enrollment_id").select(*columns)
    # People whose ID was exported in plain digits come first.
    order = [F.col("_stored") != F.col("person_id"), F.col("_stored")] if table == "participant" else []
    key = [F.col(k) for k in PRIMARY_KEYS[table]]
    rows = _one_per_key(rows, key, order)
    if table in UNIQUE:
        rows = _one_per_key(rows, [f(c) for c, f in UNIQUE[table].items()], key)
    return rows.select(*columns)


def import_exports(
    spark: SparkSession, exports: Mapping[str, DataFrame], now: dt.datetime, target: str | None = None
) -> DataFrame:
    """Import the ten exported tables, named as in the database, and publish them together.

    Nulls take the model's defaults (``now`` for a missing request time), labels are translated,
    and person IDs are rewritten to digits. Of people with equal digits, the one exported in plain
    digits is loaded, else the smallest exported ID; of rows that share another unique value, the
    one with the smallest key. The snapshot at ``target`` also holds ``quarantine`` (table_name,
    outcome, reason, row as JSON) and ``outcomes`` (table_name, outcome, rows), which is returned.
    Until all are written, readers refuse it.
    """
    own = {table: own_names(exports, table) for table in TABLES}
    published = Publication(spark, target or new_run_dir(spark, "import_exports"))
    loaded: dict[str, DataFrame] = {}
    quarantine, outcomes = [], []
    for table in TABLES:
        rows = _without_orphans(table, judged_rows(table, own[table], now), loaded)
        rows = materialize(rows, table)
        fine = rows.filter(F.col("_reason").isNull())
        loaded[table] = published.add(table, _distinct_rows(table, fine.drop("_reason", "_orphan", "_row")))
        columns = [c for c in rows.columns if not c.startswith("_")]
        outcome = F.when(F.col("_orphan").isNotNull(), "orphan").otherwise("invalid")
        quarantine.append(
            rows.filter(F.col("_reason").isNotNull()).select(
                F.lit(table).alias("table_name"),
                outcome.alias("outcome"),
                F.col("_reason").alias("reason"),
                F.coalesce("_row", F.to_json(F.struct(*columns))).alias("row"),
            )
        )
        n = fine.count()
        outcomes += [(table, "loaded", published.rows[table]), (table, "repeated", n - published.rows[table])]
    refused = published.add("quarantine", reduce(DataFrame.union, quarantine)).groupBy("table_name", "outcome").count()
    kinds = "table_name string, outcome string, rows bigint"
    counts = spark.createDataFrame([o for o in outcomes if o[2]], kinds).union(refused)
    counts = published.add("outcomes", counts.coalesce(1))
    published.commit()
    return counts
