import datetime as dt
import itertools
import random

import numpy as np
import pytest

from tallyframe.operators import as_of_join
from tallyframe.plans.realty import timing
from tallyframe.plans.sql import reference_sql
from tallyframe.sources import Tables

from .conftest import data_dir
from .oracle import assert_same


@pytest.mark.parametrize("before", [False, True])
@pytest.mark.parametrize("target_rows", [None, 25])
def test_latest_fact_is_found_in_a_crowded_key(spark, before, target_rows):
    rng = random.Random(1)
    keys = ["a"] * 8 + ["b", None, "c"]
    rows = [(k, rng.choice(keys), rng.randrange(300)) for k in range(400)]
    facts = [(key, time, None if time % 5 == 0 else time * 2) for key in ("a", "b", None) for time in rng.sample(range(40, 300), 60)]
    found = as_of_join(spark.createDataFrame(rows, "id long, key string, at int"), spark.createDataFrame(facts, "key string, seen int, value int"),
                       ["key"], "at", "seen", ["seen", "value"], before, target_rows)
    assert found.columns == ["id", "key", "at", "seen", "value"]
    want = set()
    for k, key, at in rows:
        known = [x[1:] for x in facts if x[0] == key and (x[1] < at or x[1] == at and not before)]
        want.add((k, key, at, *max(known, key=lambda x: x[0], default=(None, None))))
    assert set(map(tuple, found.collect())) == want


def test_competition_over_many_price_blocks(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    found = timing.listing_competition(t.distinct("listings"), t.flats, block_listings=20)
    assert_same(found, reference_sql("realty", "listing_competition"), folder)


def plain_cuts(values, shortest):
    """All ways to cut the series, compared."""
    v, n = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0, len(values)
    found = []
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), count):
            parts = np.split(values, cuts)
            if min(map(len, parts)) >= shortest:
                found.append((round(sum(((x - x.mean()) ** 2).sum() for x in parts) + 3 * v * np.log(n) * count, 9), count, list(cuts)))
    return min(found)[2] if found else []


def test_cuts_match_all_ways_to_cut():
    rng = np.random.default_rng(6)
    for k in range(60):
        size = rng.integers(1, 13)
        values = np.repeat(rng.integers(5, 9, 4), 3)[:size] + rng.normal(0, 0.1 + 0.2 * (k % 3), size)
        for shortest in (1, 3):
            assert timing.lasting_shifts(values, shortest) == plain_cuts(values, shortest)


def test_planted_break_is_found_whatever_the_currency(spark):
    flats = spark.createDataFrame([(k, None if k % 2 else "AAAA", 1, 10.0) for k in range(480)], "flat_id long, city_id string, rooms int, total_area double")
    months = [dt.date(2016 + m // 12, m % 12 + 1, 5) for m in range(24)]
    for factor in (1, 90):
        rows = [(k, months[k // 20], 3.0, factor * (1000 + k // 20 % 3 + (500 if k % 2 == 0 and k // 20 >= 14 else 0))) for k in range(480)]
        listings = spark.createDataFrame(rows, "flat_id long, first_day_exposition date, days_exposition double, last_price long")
        found = timing.town_price_breaks(listings, flats).collect()
        assert [(r.city_id, r.month) for r in found] == [("AAAA", dt.date(2017, 3, 1))]
        assert found[0].price_after - found[0].price_before == pytest.approx(50 * factor, abs=0.3 * factor)
