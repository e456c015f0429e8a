"""Building blocks shared by the reports and jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomwise.functions import in_range, occupying, parse_seconds
from roomwise.model import Tables
from roomwise.sources.snapshot import materialize


# Stand in for a missing value of a type that an empty text cannot be cast to.
_EARLIEST = {
    **dict.fromkeys(("byte", "short", "integer", "long", "float", "double", "decimal"), "0"),
    **dict.fromkeys(("date", "timestamp", "timestamp_ntz"), "1970-01-01"),
    "boolean": "false",
}


def members(t: Tables) -> DataFrame:
    """booking_member with repeated identical rows counted once."""
    return t.booking_member.dropDuplicates(["booking_id", "person_id"])


def bookings_in(t: Tables, date_from=None, date_to=None, occupying_only: bool = False) -> DataFrame:
    b = t.booking.filter(in_range("day", date_from, date_to))
    if occupying_only:
        b = b.filter(occupying("status"))
    return b


def enrollment_levels(t: Tables) -> DataFrame:
    """Enrollment rows with the level of their program (unknown programs drop out).

    program never grows (a fixed catalogue), so it is broadcast.
    """
    return t.enrollment.join(
        F.broadcast(t.program.select("program", "level")), "program"
    ).select("person_id", "role", "level")


def slot_seconds(t: Tables) -> DataFrame:
    """slot_id with start, end and length in seconds (malformed times give nulls)."""
    return t.slot.select(
        "slot_id",
        parse_seconds("start_time").alias("start_s"),
        parse_seconds("end_time").alias("end_s"),
    ).withColumn("seconds", F.col("end_s") - F.col("start_s"))


def prefix_sums(
    df: DataFrame,
    keys: list[str],
    values: dict[str, F.Column],
    span: int,
    order: str = "request_id",
) -> DataFrame:
    """Add, for each named value, its sum over the earlier rows (ascending ``order``, a
    unique integer column) that share ``keys``.

    The sums are computed in two levels so that one very hot key is not a single task:
    running sums inside chunks of ``span`` consecutive ``order`` values (windows per key
    and chunk), plus the total of all earlier chunks of the key (a window over one row
    per key and chunk). Rows with a null key share it with each other.
    """
    # Keys without nulls, and which of them were null, serve the windows and the join alike, so
    # that the rows are shuffled once.
    kinds = {k: df.schema[k].dataType for k in keys}
    own = {f"_k{i}": F.coalesce(k, F.lit(_EARLIEST.get(t.typeName(), "")).cast(t)) for i, (k, t) in enumerate(kinds.items())}
    nulls = reduce(Column.__add__, [F.isnull(k).cast("int") * 2**i for i, k in enumerate(keys)])
    d = df.withColumns({**own, "_nulls": nulls, "_chunk": F.floor(F.col(order) / F.lit(span))})
    d = d.select("*", *[v.cast("long").alias(f"_v_{n}") for n, v in values.items()])
    group = [*own, "_nulls"]
    inside = Window.partitionBy(*group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = d.select(
        "*", *[F.coalesce(F.sum(f"_v_{n}").over(inside), F.lit(0)).alias(f"_in_{n}") for n in values]
    )
    totals = within.groupBy(*group, "_chunk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *group,
        "_chunk",
        *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_b_{n}") for n in values],
    )
    out = within.join(totals, [*group, "_chunk"])
    return out.select(*df.columns, *[(F.col(f"_in_{n}") + F.col(f"_b_{n}")).alias(n) for n in values])


def spread(df: DataFrame, *keys: str, rows: int = 1 << 20) -> DataFrame:
    """Deal a table by ``keys`` over so many partitions that a task gets about ``rows``, at any size."""
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows))
    return df.repartition(parts, *keys)


def number_rows(df: DataFrame, order: str, column: str = "_n") -> DataFrame:
    """Add ``column`` = 1, 2, ... in ascending ``order`` without a global window.

    Rows are range-partitioned on ``order``; partition sizes (one row per partition)
    become offsets, added to the row number inside each partition.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = materialize(
        df.repartitionByRange(parts, order).withColumn("_pid", F.spark_partition_id()), "numbered"
    )
    sizes = ranged.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    offsets = sizes.select(
        "_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off")
    )
    within = F.row_number().over(Window.partitionBy("_pid").orderBy(order))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(column, F.col("_off") + within)
        .drop("_pid", "_off")
    )
