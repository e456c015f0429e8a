"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb


def duck(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(directory, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(values) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in values]


def spark_rows(df) -> list[tuple]:
    return rows(df.collect())


def sql_rows(directory: str, sql: str) -> list[tuple]:
    return rows(duck(directory).execute(sql).fetchall())


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def same(df, directory: str, sql: str, ordered: bool = False) -> tuple[bool, str]:
    got = spark_rows(df)
    want = sql_rows(directory, sql)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    if got == want:
        return True, ""
    extra = [r for r in got if r not in want][:5]
    missing = [r for r in want if r not in got][:5]
    return False, f"got {len(got)} rows, want {len(want)}; extra {extra}; missing {missing}"
