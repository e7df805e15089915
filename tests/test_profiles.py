"""Numeric profiles, per-entity metrics and monthly open/close counts, checked against
straightforward Python computations on small rows that include NULLs, ties, an empty
group and a hot key."""

import datetime as dt
import math
import random
import statistics

import pytest

from tallyframe.operators import numeric_profile, open_close_by_month, per_entity_metrics
from tallyframe.operators.ordering import ROWS_PER_BUCKET_CONF


@pytest.fixture
def tiny_ranges(spark):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "23")
    yield
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


def _rows(n=400, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = None if rng.random() < 0.05 else ("hot" if rng.random() < 0.4 else rng.choice("abcd"))
        v = None if rng.random() < 0.1 else float(rng.randint(0, 40))
        rows.append((i, g, v))
    rows.append((n, "only_nulls", None))
    return rows


def _disc(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(p * len(s))) - 1]


def _cont(values, p):
    s = sorted(values)
    h = p * (len(s) - 1)
    lo = math.floor(h)
    return s[lo] + (h - lo) * (s[min(lo + 1, len(s) - 1)] - s[lo])


@pytest.mark.parametrize("method", ["disc", "cont"])
def test_numeric_profile_by_group_matches_python(spark, tiny_ranges, method):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r.g: r for r in numeric_profile(df, "v", by=["g"], percentiles=[0.25, 0.5, 0.9], method=method,
                                           names=["q1", "med", "p90"]).collect()}
    pick = _disc if method == "disc" else _cont
    groups = {r[1] for r in rows}
    assert set(got) == groups
    for g in groups:
        vals = [r[2] for r in rows if r[1] == g and r[2] is not None]
        r = got[g]
        assert r.rows == sum(1 for x in rows if x[1] == g) and r["count"] == len(vals)
        if not vals:
            assert (r["sum"], r["min"], r["mean"], r.med) == (None, None, None, None)
            continue
        assert r["sum"] == pytest.approx(sum(vals)) and (r["min"], r["max"]) == (min(vals), max(vals))
        assert r.mean == pytest.approx(statistics.fmean(vals))
        assert r.stddev == (pytest.approx(statistics.stdev(vals)) if len(vals) > 1 else None)
        assert (r.q1, r.med, r.p90) == pytest.approx((pick(vals, 0.25), pick(vals, 0.5), pick(vals, 0.9)))


def test_numeric_profile_overall_and_empty(spark):
    df = spark.createDataFrame([(1, 3.0), (2, None), (3, 1.0), (4, 2.0)], "id long, v double")
    r = numeric_profile(df, "v", percentiles=[0.5]).first()
    assert (r.rows, r["count"], r["sum"], r.p0_5) == (4, 3, 6.0, 2.0)
    empty = numeric_profile(df.where("id > 10"), "v", percentiles=[0.5]).collect()
    assert [(e.rows, e["count"], e.p0_5) for e in empty] == [(0, 0, None)]


@pytest.mark.parametrize("base", ["active", "all"])
def test_per_entity_metrics(spark, base):
    entities = spark.createDataFrame([(1, "x"), (2, "x"), (3, "x"), (4, "y"), (5, None)], "k long, grp string")
    # entity 9 is unknown; entity 3 has no facts
    facts = spark.createDataFrame([(1, 10.0), (1, 20.0), (2, None), (4, 5.0), (9, 100.0), (5, 1.0)],
                                  "k long, value double")
    got = {r.grp: tuple(r)[1:] for r in per_entity_metrics(entities, facts, "k", "value", ["grp"], base=base).collect()}
    if base == "active":
        assert got == {"x": (2, 1.5, 15.0), "y": (1, 1.0, 5.0), None: (1, 1.0, 1.0)}
    else:
        assert got == {"x": (3, 1.0, 10.0), "y": (1, 1.0, 5.0), None: (1, 1.0, 1.0)}


def test_open_close_by_month(spark):
    d = dt.date
    rows = [(d(2018, 1, 31), 1.0, 10.0), (d(2018, 1, 5), None, 20.0), (d(2017, 1, 9), 0.5, None),
            (d(2018, 3, 1), 400.0, 40.0), (d(2018, 12, 31), 1.9, 50.0)]
    df = spark.createDataFrame(rows, "start date, days double, area double")
    got = {r.month: tuple(r)[1:] for r in open_close_by_month(df, "start", "days", {"mean_area": df.area}).collect()}
    # month 1 closes: 2018-02-01 (Feb), never, 2017-01-09 (Jan); 2018-03-01 + 400 days is April;
    # 2018-12-31 + 1 day is January
    assert got == {1: (3, 2, 15.0), 3: (1, None, 40.0), 12: (1, None, 50.0)}
