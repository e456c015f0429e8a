"""Attendance and status updates fed by a stream.

Updates of one booking only affect that booking, apart from sanctions, which are
deduplicated across bookings when a version is published. Bookings are hashed
into buckets; each micro-batch:

1. stores its rows under its batch id;
2. applies again, in seq order, every update received so far for the buckets it
   touches and overwrites those bucket partitions of the effect tables (a row
   without a booking stands in each, so that buckets left empty are replaced too);
3. publishes a new version of booking, booking_member, sanction, the per-booking
   result and the rejects from the effects of all buckets.

Late and repeated updates therefore land in seq order, each seq once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomwise.model import schema_of
from roomwise.plans.updates import UpdateParts, combine_parts, update_parts
from roomwise.session import configure
from roomwise.sources import load_tables, new_run_dir, publish_snapshot
from roomwise.streaming.common import feed, overwrite_partitions, run, store_batch

PARTS = ("final", "last_sheet", "absences", "rejects")


def _bucket(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(buckets)).alias("bucket")


def booking_updates_stream(
    spark: SparkSession,
    source: str,
    state_dir: str | None = None,
    buckets: int = 64,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Apply updates streamed from ``source``; return the latest per-booking result.

    Without ``available_now`` the stream runs on, and the running query is returned.
    """
    configure(spark)
    state_dir = state_dir or new_run_dir(spark, "booking_updates_stream")
    t = load_tables(spark, source)
    cols = [f.name for f in schema_of("booking_update").fields]

    def received() -> DataFrame:
        return spark.read.parquet(os.path.join(state_dir, "received")).select(*cols)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, state_dir, batch_id)
        touched = batch.select(_bucket("booking_id", buckets)).distinct()
        ups = (
            received()
            .withColumn("bucket", _bucket("booking_id", buckets))
            .join(touched, "bucket", "left_semi")
            .drop("bucket")
        )
        parts = update_parts(t.with_(booking_update=ups))
        for name in PARTS:
            df = getattr(parts, name)
            overwrite_partitions(
                df.withColumn("bucket", _bucket("booking_id", buckets)).unionByName(
                    touched, allowMissingColumns=True
                ),
                os.path.join(state_dir, "effects", name),
                "bucket",
            )
        publish(batch_id)

    def effects(name: str) -> DataFrame:
        stored = spark.read.parquet(os.path.join(state_dir, "effects", name))
        return stored.filter(F.col("booking_id").isNotNull()).drop("bucket")

    def publish(batch_id: int) -> None:
        parts = UpdateParts(*[effects(name) for name in PARTS])
        result = combine_parts(t, parts)
        publish_snapshot(
            spark,
            {
                "result": result.result,
                "booking": result.booking,
                "booking_member": result.booking_member,
                "sanction": result.sanction,
                "rejects": result.rejects,
            },
            os.path.join(state_dir, "published", f"v={batch_id}"),
            overwrite=True,
        )
        spark.createDataFrame([(batch_id,)], "version BIGINT").coalesce(1).write.mode(
            "overwrite"
        ).json(os.path.join(state_dir, "latest"))

    stream = feed(spark, source, "booking_update")
    query = run(stream.writeStream.foreachBatch(on_batch), os.path.join(state_dir, "checkpoint"), available_now)
    if not available_now:
        return query
    latest = spark.read.json(os.path.join(state_dir, "latest")).first()["version"]
    return spark.read.parquet(os.path.join(state_dir, "published", f"v={latest}", "result"))
