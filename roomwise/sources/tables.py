"""Typed scans of the booking tables from file exports (Parquet, CSV, JSON) or JDBC."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomwise.model import SCHEMAS, TABLE_NAMES, Tables, schema_of

FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def _same_shape(found: StructType, declared: StructType) -> bool:
    if len(found.fields) != len(declared.fields):
        return False
    for f, d in zip(found.fields, declared.fields):
        if f.name != d.name or f.dataType != d.dataType:
            return False
    return True


def open_table(reader: DataFrameReader, source: str, name: str, fmt: str) -> DataFrame:
    """Read ``<name>.<fmt>``, or else the folder ``<name>`` of a published snapshot."""
    try:
        return reader.format(fmt).load(os.path.join(source, f"{name}.{fmt}"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return reader.format(fmt).load(os.path.join(source, name))


def read_table(
    spark: SparkSession,
    source: str,
    name: str,
    fmt: str = "parquet",
    check: bool = True,
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """Read one table with its declared schema.

    ``optional`` columns may be missing from a Parquet table; they are then null.

    Parquet files carry their own schema, which is compared with the declaration
    (names, order and types) from the footer alone, before any data is read.
    CSV and JSON are parsed with the declared schema in FAILFAST mode; a CSV header must
    name the declared columns in their order.
    """
    declared = schema_of(name)
    if fmt == "parquet":
        df = open_table(spark.read, source, name, fmt)
        lacking = [c for c in optional if c not in df.columns]
        if lacking:
            df = df.select("*", *[F.lit(None).cast(declared[c].dataType).alias(c) for c in lacking])
            df = df.select(*[c for c in declared.names if c in df.columns], *set(df.columns) - set(declared.names))
        if check and not _same_shape(df.schema, declared):
            raise SchemaMismatch(
                f"{name}: found {df.schema.simpleString()}, declared {declared.simpleString()}"
            )
        return df
    reader = spark.read.schema(declared).option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    if fmt in ("csv", "json"):
        return open_table(reader, source, name, fmt)
    raise ValueError(f"unknown format {fmt}")


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Partitioned JDBC scan of one table, projected to the declared schema."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    declared = schema_of(name)
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def load_tables(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    names: tuple[str, ...] = TABLE_NAMES,
) -> Tables:
    """The model (and input feeds) under ``source`` as a :class:`Tables` bundle.

    Each table is read with its declared schema the first time a job uses it.
    """
    allowed = set(names)

    def loader(name: str) -> DataFrame | None:
        if name not in allowed:
            return None
        return read_table(spark, source, name, fmt)

    return Tables(loader)


def load_all(spark: SparkSession, source: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Every table read and schema-checked now; fails before returning on any mismatch.

    A Parquet table's schema comes from one of its files. Here the footers of the others are
    compared too, so that a file without a column is not read as one with nulls.
    """
    frames = {name: read_table(spark, source, name, fmt) for name in TABLE_NAMES}
    if fmt == "parquet":
        files = [(name, file) for name, df in frames.items() for file in _other_files(df)]
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            schemas = pool.map(lambda f: spark.read.parquet(f[1]).schema, files)
            for (name, file), found in zip(files, schemas, strict=True):
                if not _same_shape(found, schema_of(name)):
                    raise SchemaMismatch(f"{file}: found {found.simpleString()}, declared {SCHEMAS[name]}")
    return frames


def _other_files(df: DataFrame) -> list[str]:
    """The files of a table that has more than one."""
    files = df.inputFiles()
    return files if len(files) > 1 else []


# Rows per table, as a reference for the typed load (DuckDB).
LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM {name}" for name in TABLE_NAMES
)
