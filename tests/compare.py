"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

TABLES = ("otlp_payloads", "span_rows", "token_events", "schema_versions")


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return sorted((normalize(r) for r in con.execute(sql).fetchall()), key=repr)


def columns_of_duckdb(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]
