"""Sets of ids kept as ranges, for feeds whose ids are handed out in order.

Ranges are merged and looked up within blocks of consecutive ids, so that no task sees them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = 1 << 18


def merge_ids(ranges: DataFrame, span: int = SPAN) -> DataFrame:
    """``first`` and ``last`` of the ranges that the given ones form where they touch or overlap.

    A range that ends where a block of ``span`` ids does isn't joined with the next. No given range
    may reach over a block's end; single ids and earlier results don't.
    """
    rows = ranges.select("first", "last", F.floor(F.col("first") / span).alias("block")).dropna()
    # Dealt by block at once, so that rows are shuffled once for all steps.
    rows = rows.repartition("block").distinct()
    order = Window.partitionBy("block").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.max("last").over(order) + 1 < F.col("first"), F.lit(True)).cast("int")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("apart", apart).withColumn("part", F.sum("apart").over(upto))
    return rows.groupBy("block", "part").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("block", "part")


def ids_within(ids: DataFrame, ranges: DataFrame, span: int = SPAN) -> DataFrame:
    """The different ids of a one-column table that lie in one of the ranges of :func:`merge_ids`."""
    (name,) = ids.columns
    asked = ids.dropna().distinct().select(F.col(name).alias("first"), F.lit(None).cast("long").alias("last"))
    rows = asked.unionByName(ranges).withColumn("block", F.floor(F.col("first") / span))
    order = Window.partitionBy("block").orderBy("first")
    rows = rows.withColumn("reach", F.max("last").over(order))
    return rows.filter("last is null and reach >= first").select(F.col("first").alias(name))
