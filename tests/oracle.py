"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["races", "game_items", "players", "purchases", "courses", "students", "enrolments",
          "homework_links", "homework_done", "towns", "flats", "listings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalise(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def assert_same(spark_df, sql: str, folder: str, places: int = 6, ordered_by: str | None = None):
    got_rows = [tuple(r) for r in spark_df.collect()]
    con = duck(folder)
    want_rows = con.execute(sql).fetchall()
    want_cols = [d[0] for d in con.description]
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got, want = normalise(got_rows, places), normalise(want_rows, places)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=10 ** -places), (g, w)
            else:
                assert a == b, (g, w)
    if ordered_by:
        values = [r[spark_df.columns.index(ordered_by)] for r in got_rows]
        assert values == sorted(values, reverse=True)
