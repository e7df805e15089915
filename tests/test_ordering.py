"""The range-split paths of the ordering operators, forced with tiny ranges and compared
with straightforward pandas computations on the same rows."""

import datetime as dt
import math
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.operators import exact_percentiles, global_prefix, key_scan, quantile_tiers, sessionize, event_gaps
from tallyframe.operators.ordering import ROWS_PER_BUCKET_CONF


@pytest.fixture(params=["5000", "37"], ids=["one-range", "many-ranges"])
def tiny_ranges(spark, request):
    spark.conf.set(ROWS_PER_BUCKET_CONF, request.param)
    yield
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


def _events(n=1500, seed=3):
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2024, 1, 1)
    for i in range(n):
        # one hot key holds about a third of the rows; times repeat to test tie-breaks
        key = 0 if rng.random() < 0.34 else rng.randint(1, 60)
        ts = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20) // 7 * 7)
        value = None if rng.random() < 0.05 else Decimal(rng.randint(-500, 5000)) / 100
        rows.append((i, key, ts, value))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id long, key long, ts timestamp_ntz, value decimal(18,2)")


def test_global_prefix_counts_positions(spark, tiny_ranges):
    rows = _events()
    out, n = global_prefix(_frame(spark, rows), ["ts", "id"])
    got = {r.id: r._prefix for r in out.collect()}
    order = sorted(rows, key=lambda r: (r[2], r[0]))
    assert n == len(rows)
    assert got == {r[0]: i for i, r in enumerate(order)}


def test_quantile_tiers_equal_ntile(spark, tiny_ranges):
    rows = _events(997)
    out = quantile_tiers(_frame(spark, rows), ["key", "id"], 10, out="tier")
    got = {r.id: r.tier for r in out.collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    n, k = len(order), 10
    q, r = divmod(n, k)
    expect = {}
    pos = 0
    for t in range(1, k + 1):
        size = q + (1 if t <= r else 0)
        for row in order[pos:pos + size]:
            expect[row[0]] = t
        pos += size
    assert got == expect


def test_tiers_of_seven_equal_values(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(1, 8)], "id long, v double")
    got = [r.tier for r in quantile_tiers(df, ["v", "id"], 3, out="tier").orderBy("id").collect()]
    assert got == [1, 1, 1, 2, 2, 3, 3]


def test_key_scan_matches_window(spark, tiny_ranges):
    rows = _events()
    out = event_gaps(_frame(spark, rows), "key", "ts", "id")
    got = {r.id: (r.seq, r.gap_days) for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["id", "key", "ts", "value"]).sort_values(["key", "ts", "id"])
    pdf["seq"] = pdf.groupby("key").cumcount() + 1
    prev = pdf.groupby("key")["ts"].shift(1)
    pdf["gap"] = (pdf["ts"].dt.normalize() - prev.dt.normalize()).dt.days
    expect = {r.id: (r.seq, None if math.isnan(r.gap) else int(r.gap)) for r in pdf.itertuples()}
    assert got == expect


def test_sessions_match_sequential_scan(spark, tiny_ranges):
    rows = _events()
    out = sessionize(_frame(spark, rows), "key", "ts", "id", 30 * 60)
    got = {r.id: r.session_start for r in out.collect()}
    expect = {}
    for key in {r[1] for r in rows}:
        prev = start = None
        for r in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            if prev is None or (r[2] - prev).total_seconds() > 1800:
                start = r[2]
            expect[r[0]] = start
            prev = r[2]
    assert got == expect


@pytest.mark.parametrize("method", ["disc", "cont"])
def test_percentiles_match_definition(spark, tiny_ranges, method):
    rows = _events()
    ps = [0.01, 0.1, 0.25, 0.5, 0.9, 0.99]
    out = exact_percentiles(_frame(spark, rows).withColumn("grp", F.col("key") % 3), "value", ps, by=["grp"],
                            method=method)
    got = {(r.grp, r.p): r.value for r in out.collect()}
    expect = {}
    for g in range(3):
        values = sorted(r[3] for r in rows if r[1] % 3 == g and r[3] is not None)
        n = len(values)
        for p in ps:
            if method == "disc":
                expect[(g, p)] = values[math.ceil(Decimal(str(p)) * n) - 1]
            else:
                h = 1 + Decimal(str(p)) * (n - 1)
                lo, hi = values[math.floor(h) - 1], values[math.ceil(h) - 1]
                expect[(g, p)] = float(lo) + float(h - math.floor(h)) * (float(hi) - float(lo))
    assert set(got) == set(expect)
    for k in expect:
        assert float(got[k]) == pytest.approx(float(expect[k]), abs=1e-9), k


def test_percentile_bounds_on_one_to_hundred(spark):
    from tallyframe.operators import Bound, percentile_bounds, trim_outliers
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)] + [(None,)], "x double")
    bounds = [Bound("hi", "x", 0.99), Bound("lo", "x", 0.01, upper=False)]
    limits = percentile_bounds(df, bounds)
    assert tuple(limits.first()) == (99.0, 1.0)
    kept = sorted(r.x for r in trim_outliers(df, limits, bounds).collect())
    assert kept == [float(i) for i in range(2, 99)]


def test_exactly_thirty_minutes_continue_a_session(spark):
    at = dt.datetime(2024, 1, 1)
    half = dt.timedelta(minutes=30)
    rows = [(1, 1, at, None), (2, 1, at + half, None), (3, 1, at + 2 * half + dt.timedelta(milliseconds=500), None)]
    got = {r.id: r.session_start for r in sessionize(_frame(spark, rows), "key", "ts", "id", 1800).collect()}
    assert got == {1: at, 2: at, 3: rows[2][2]}
