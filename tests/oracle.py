"""Compares a Spark result with DuckDB running the reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("transcript_rows", "credential_awards", "upload_rows", "export_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, columns=None):
    con = duck(data_dir)
    rel = con.sql(sql)
    expected_cols = [c for c in rel.columns]
    got_cols = spark_df.columns
    if columns is not None:
        assert got_cols == list(columns), (got_cols, columns)
    assert [c.lower() for c in got_cols] == [c.lower() for c in expected_cols], (got_cols, expected_cols)
    expected = normalise(rel.fetchall())
    got = normalise([tuple(r) for r in spark_df.collect()])
    assert len(got) == len(expected), (len(got), len(expected))
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, mismatches[:5]
