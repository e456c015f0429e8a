"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roomwise.model import schema_of


def feed(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The table ``name`` under ``source`` read as a stream with its declared schema.

    It may be one file, several whose names begin with the table's, or a folder of part files.
    """
    return spark.readStream.schema(schema_of(name)).parquet(os.path.join(source, f"{name}*"))


def store_batch(batch: DataFrame, state_dir: str, batch_id: int) -> None:
    """Keep a micro-batch under its id; a retry rewrites the same folder."""
    batch.write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(state_dir, "received", f"batch_id={batch_id}"))


def received(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """Every row received so far (all stored batches), with the declared schema."""
    return spark.read.schema(schema_of(name)).parquet(os.path.join(state_dir, "received"))


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace only the partitions of ``column`` present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def run(query_builder, checkpoint: str, available_now: bool = True):
    """Start the stream; with ``available_now`` process what is there and stop."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q
