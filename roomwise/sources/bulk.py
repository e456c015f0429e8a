"""Bulk loads: idempotent key-skipping loads and inserts that fill column defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def load_missing(
    target: DataFrame, rows: DataFrame, keys: list[str], order: str | None = None
) -> DataFrame:
    """Rows of a batch whose key is not in ``target``; the first row per key wins.

    With ``order`` the first is the smallest ``order`` value; without it any copy
    wins, which is exact when repeated keys carry identical rows. Loading the same
    batch again returns no rows.
    """
    if order is None:
        first = rows.dropDuplicates(keys)
    else:
        w = Window.partitionBy(*keys).orderBy(order)
        first = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    return first.join(target.select(*keys), keys, "left_anti")


# Loading booking_member into an empty target keeps one row per key; repeated keys
# are identical copies, so the reference result is the distinct rows.
LOAD_MISSING_SQL = "SELECT DISTINCT * FROM booking_member"


def fill_member_defaults(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """booking_member rows with requested_at defaulting to ``now`` and attended to false.

    ``now`` has no time zone; it is passed as text, since a literal would shift it to the session's.
    """
    return rows.dropDuplicates(["person_id", "booking_id"]).select(
        "person_id",
        "booking_id",
        F.coalesce("requested_at", F.lit(str(now)).cast("timestamp_ntz")).alias("requested_at"),
        F.coalesce("attended", F.lit(False)).alias("attended"),
    )


def fill_booking_defaults(rows: DataFrame) -> DataFrame:
    """booking rows with a null status set to the default, active."""
    return rows.withColumn("status", F.coalesce("status", F.lit("active")))


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``target`` with ``rows`` appended, columns aligned by name."""
    return target.unionByName(rows.select(*target.columns))
