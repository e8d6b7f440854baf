"""Comparing DataFrames with expected rows, order-insensitively."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

LOG_TABLES = ("order_log", "store_log", "greeting_log", "word_log", "abbreviation_log", "alphabet_log")


def norm(v):
    """A hashable, comparable form of a collected value."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        d = r.asDict(recursive=True) if hasattr(r, "asDict") else dict(r)
        out.append(tuple(norm(d[c]) for c in columns))
    return sorted(out, key=repr)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of(df.collect(), columns)


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOG_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str, columns=None):
    rel = con.sql(sql)
    cols = columns or rel.columns
    records = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    return rows_of(records, cols)


def diff(a, b, limit=5):
    """Short description of the difference of two sorted row lists."""
    sa, sb = set(a), set(b)
    only_a = sorted(sa - sb, key=repr)[:limit]
    only_b = sorted(sb - sa, key=repr)[:limit]
    return f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}"
