"""Publishing job outputs as snapshots.

Parquet has no in-place UPDATE, so every job writes a new snapshot folder: one
sub-folder per table, then a manifest written last. A reader treats a folder
without its manifest as incomplete. Paths being read are never overwritten.

Large tables can be stored by month. A new snapshot then holds only the months that changed, and
its manifest names the folders of earlier snapshots that hold the others; those must be kept as
long as a snapshot that names them is read.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OUTPUT_ROOT_CONF = "spark.roomwise.output.dir"
MANIFEST = "_manifest"
# A table has a row without month; one stored by month has its schema there, and a row for each month.
MANIFEST_SCHEMA = "table_name STRING, rows BIGINT, month INT, path STRING, schema STRING"


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    Taken from ``spark.roomwise.output.dir``, else from ``spark.checkpoint.dir`` (the
    cluster's shared folder). Only a local-mode session without either gets a
    fresh temporary folder.
    """
    conf = spark.conf
    root = conf.get(OUTPUT_ROOT_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir or spark.roomwise.output.dir to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="roomwise-")
        spark.conf.set(OUTPUT_ROOT_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a folder under the output root only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = os.path.join(output_root(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job."""
    return os.path.join(output_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


class Publication:
    """A snapshot that is written table by table; :meth:`commit` makes it readable as a whole.

    ``overwrite`` lets a retried streaming batch rewrite its own version folder.
    """

    def __init__(self, spark: SparkSession, target: str, overwrite: bool = False):
        self.spark, self.target = spark, target
        self.mode = "overwrite" if overwrite else "errorifexists"
        self.rows: dict[str, int] = {}
        self.entries: list[tuple] = []

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and return it read back."""
        path = os.path.join(self.target, name)
        df.write.mode(self.mode).parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self.rows[name] = back.count()
        self.entries.append((name, self.rows[name], None, None, None))
        return back

    def add_months(
        self, name: str, df: DataFrame, previous: str | None = None, changed: Iterable[int] | None = None
    ) -> None:
        """Write the changed months of a table, given by its column ``month``, and keep the others.

        ``df`` has the whole new content of the months ``changed``, and no other rows. The other months
        are those of the snapshot ``previous``. Without it, ``df`` is the whole table.
        """
        folder = os.path.join(self.target, "months", name)
        order = [c for c in ("day", "booking_id", "person_id") if c in df.columns]
        laid_out = df.repartitionByRange("month", *order).sortWithinPartitions("month", *order)
        laid_out.write.mode(self.mode).partitionBy("month").parquet(folder)
        schema = StructType([f for f in df.schema if f.name != "month"])
        stored = StructType([*schema, df.schema["month"]])
        counts = self.spark.read.schema(stored).parquet(folder).groupBy("month").count().collect()
        parts = [(name, r["count"], r.month, os.path.join(folder, f"month={r.month}"), None) for r in counts]
        if previous:
            gone = set(changed or ())
            parts += [tuple(e) for e in manifest(self.spark, previous, name) if e.month is not None and e.month not in gone]
        self.rows[name] = sum(p[1] for p in parts)
        self.entries += [(name, self.rows[name], None, None, schema.json()), *parts]

    def commit(self) -> None:
        """Write the manifest, without which readers refuse the snapshot."""
        counts = self.spark.createDataFrame(self.entries, MANIFEST_SCHEMA)
        counts.coalesce(1).write.mode(self.mode).json(os.path.join(self.target, MANIFEST))


def publish_snapshot(
    spark: SparkSession, frames: dict[str, DataFrame], target: str, overwrite: bool = False
) -> dict[str, DataFrame]:
    """Write every frame under ``target/<name>``, then the manifest; return the frames read back."""
    published = Publication(spark, target, overwrite)
    out = {name: published.add(name, df) for name, df in frames.items()}
    published.commit()
    return out


def month_of(day: Column) -> Column:
    """Year and month as one number, such as 202511."""
    return F.year(day) * 100 + F.month(day)


def manifest(spark: SparkSession, target: str, name: str) -> list[Row]:
    """What a snapshot's manifest says of one table; fails if the snapshot is incomplete."""
    rows = spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(target, MANIFEST))
    return rows.filter(F.col("table_name") == name).collect()


def read_snapshot(spark: SparkSession, target: str, name: str, months: Iterable[int] | None = None) -> DataFrame:
    """Read a table of a published snapshot; fails if the snapshot is incomplete.

    With ``months``, only the files of those months are read; the table must be stored by month.
    """
    entries = manifest(spark, target, name)
    schema = next((e.schema for e in entries if e.schema), None)
    if schema is None:
        if months is not None:
            raise ValueError(f"{name} is not stored by month")
        return spark.read.parquet(os.path.join(target, name))
    schema, wanted = StructType.fromJson(json.loads(schema)), None if months is None else set(months)
    paths = [e.path for e in entries if e.month is not None and (wanted is None or e.month in wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def materialize(df: DataFrame, label: str = "cut") -> DataFrame:
    """Compute ``df`` once, write it as Parquet under the checkpoint folder, read it back.

    This cuts the lineage like ``checkpoint()`` but runs the plan a single time
    (an eager reliable checkpoint computes it twice) and stores it columnar, packed tightly.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root, f"roomwise-{label}-{uuid.uuid4().hex[:12]}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
