"""Comparing Spark results with DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["responses", "crawl_jobs", "stored_pages", "stored_links", "proxy_records"]


def duck(root: str, sql: str):
    """Run DuckDB SQL with the tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_same_rows(df, expected_rows, columns=None):
    got = rows_of(df.select(*columns) if columns else df)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
