"""Booking admission fed by a stream of requests.

Every admission rule looks only at one ISO week (the slot, the day and the week of
the requested day all lie inside it), so a micro-batch only changes the decisions
of the weeks it touches. Each batch:

1. stores its rows under its batch id;
2. decides again every request received so far for the touched weeks, against the
   stored tables, and overwrites those week partitions of the decision table, which also
   holds what the bookings and members of accepted requests need;
3. numbers the accepted requests in request_id order and publishes a new version
   of booking, booking_member, the decisions and the rejects.

Late requests with smaller ids therefore still take effect in request_id order, and
after the whole feed is consumed the decisions equal those of the batch job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomwise.functions import iso_week
from roomwise.model import schema_of
from roomwise.plans.admission import admit, rank_accepted, stored_rows
from roomwise.session import configure
from roomwise.sources import load_tables, new_run_dir, publish_snapshot
from roomwise.sources.snapshot import materialize
from roomwise.streaming.common import feed, overwrite_partitions, run, store_batch


def _received(spark: SparkSession, state_dir: str) -> DataFrame:
    cols = [f.name for f in schema_of("booking_request").fields]
    return spark.read.parquet(os.path.join(state_dir, "received")).select(*cols)


def admit_bookings_stream(
    spark: SparkSession,
    source: str,
    state_dir: str | None = None,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Admit requests streamed from ``source``; return the latest published decisions.

    Without ``available_now`` the stream runs on, and the running query is returned.

    ``state_dir`` holds received batches, decisions per week, published versions and
    the stream checkpoint; pass the same folder to resume after a stop.
    """
    configure(spark)
    state_dir = state_dir or new_run_dir(spark, "admit_bookings_stream")
    t = load_tables(spark, source)
    decided_path = os.path.join(state_dir, "decided")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, state_dir, batch_id)
        weeks = batch.select(iso_week("day").alias("week")).distinct()
        # A calendar has few weeks, which Spark can't tell from a micro-batch.
        reqs = (
            _received(spark, state_dir)
            .withColumn("week", iso_week("day"))
            .join(F.broadcast(weeks), "week", "left_semi")
            .drop("week")
        )
        overwrite_partitions(admit(t.with_(booking_request=reqs)).by_week(), decided_path, "week")
        publish(batch_id)

    def publish(batch_id: int) -> None:
        decided = spark.read.parquet(decided_path).drop("week")
        accepted = F.col("decision") == "accepted"
        won = materialize(rank_accepted(spark, decided.filter(accepted), t.booking), "accepted")
        refused = decided.filter(~accepted).select("request_id", "decision")
        decisions = won.select("request_id", "decision", "booking_id").unionByName(refused, allowMissingColumns=True)
        bookings, new_members = stored_rows(won)
        version = os.path.join(state_dir, "published", f"v={batch_id}")
        publish_snapshot(
            spark,
            {
                "decisions": decisions,
                "booking": t.booking.unionByName(bookings),
                "booking_member": t.booking_member.unionByName(new_members),
                "rejects": refused.withColumnRenamed("decision", "reason"),
            },
            version,
            overwrite=True,
        )
        spark.createDataFrame([(batch_id,)], "version BIGINT").coalesce(1).write.mode(
            "overwrite"
        ).json(os.path.join(state_dir, "latest"))

    stream = feed(spark, source, "booking_request")
    query = run(stream.writeStream.foreachBatch(on_batch), os.path.join(state_dir, "checkpoint"), available_now)
    if not available_now:
        return query
    latest = spark.read.json(os.path.join(state_dir, "latest")).first()["version"]
    return spark.read.parquet(os.path.join(state_dir, "published", f"v={latest}", "decisions"))
