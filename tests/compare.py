"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def duck(root: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in res), key=repr)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a, only_b = sorted(sa - sb, key=repr)[:limit], sorted(sb - sa, key=repr)[:limit]
    return f"spark={len(a)} sql={len(b)}\nonly spark: {only_a}\nonly sql: {only_b}"
