"""What several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Memory(dict):
    """A dictionary that computes what it lacks and holds at most two ``limit``s of entries.

    When it is full, its entries become the older half; entries still in use move back.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, through Spark's own file systems."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring models: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, name: str) -> DataFrame:
    """doc_id and ``label`` of the documents that a model may learn from.

    A document labelled more than once counts once, with its larger label.
    """
    rows = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col(name).alias("label"))
    return rows.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def text_key(text: Column) -> Column:
    """Tells texts of one doc_id apart where ids repeat."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def running_sums(numbers: Column, block: int = 64) -> Column:
    """Sums of an integer array up to each of its elements, by way of sums of whole blocks."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, x: a + x)

    def sums(x: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(x) - 1) / block).cast("int")),
            lambda b: total(F.slice(x, b * block + 1, block)),
        )
        starts = let(blocks, lambda y: F.transform(y, lambda _, b: total(F.slice(y, F.lit(1), b))))

        def within(before: Column, b: Column) -> Column:
            places = F.sequence(F.lit(1), F.least(F.lit(block), F.size(x) - b * block))
            return F.transform(places, lambda i: before + total(F.slice(x, b * block + 1, i)))

        return F.when(F.size(x) > 0, F.flatten(F.transform(starts, within))).otherwise(F.array().cast("array<int>"))

    return let(numbers, sums)
