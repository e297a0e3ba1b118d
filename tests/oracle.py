"""Helpers that compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("directory_pages", "listing_responses", "snapshot_lines", "uploaded_lines",
          "messages", "offset_log", "model_scores", "stored_snapshots")


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute("CREATE VIEW %s AS SELECT * FROM read_parquet('%s/%s.parquet')"
                    % (t, base_dir, t))
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e9 else float("%.9g" % v)
    if isinstance(v, decimal.Decimal):
        return norm(float(v)) if v != int(v) else int(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_matches(df, base_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck_rows(base_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [norm(tuple(r)) for r in df.collect()]
    want = [norm(tuple(r)) for r in expected]
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
