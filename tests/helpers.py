"""Comparison helpers: Spark results against DuckDB reference SQL, order-insensitive."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["history_raw", "api_responses", "plays", "past_skips", "playlist_tracks",
          "playlist_snapshots", "stream_counts"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def duck(sf_dir: str | None = None, frames: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    if sf_dir:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    for name, pdf in (frames or {}).items():
        con.register(name, pdf)
    return con


def sql_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql):
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, (len(got), len(expected), sorted(set(got) - set(expected), key=_key)[:3],
                             sorted(set(expected) - set(got), key=_key)[:3])
