"""Closeness of items against a dense solution of the same walk, on made-up purchases."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from tallyframe.operators.walks import walk_shares
from tallyframe.plans.game import related
from tallyframe.sources.schemas import SCHEMAS

from .conftest import data_dir

DAY = dt.datetime(2024, 3, 1)


def dense_shares(weights: np.ndarray, follow: float = 0.85) -> np.ndarray:
    steps = weights / weights.sum(axis=1, keepdims=True)
    return (1 - follow) * np.linalg.inv(np.eye(len(weights)) - follow * steps)


def test_shares_equal_a_dense_solution(spark):
    rng = random.Random(4)
    size = 60  # a chain of 40 nodes with a few short cuts, and a separate group of 20
    pairs = {(k, k + 1): 1 + k % 3 for k in range(39)} | {(3, 9): 5, (20, 24): 2}
    pairs |= {(a, b): rng.randint(1, 9) for a in range(40, 60) for b in range(a + 1, 60) if b == a + 1 or rng.random() < 0.2}
    weights = np.zeros((size, size))
    for (a, b), weight in pairs.items():
        weights[a, b] = weights[b, a] = weight
    links = spark.createDataFrame([(a * 7, b * 7, int(weights[a, b])) for a, b in np.argwhere(weights).tolist()],
                                  "from_node long, to_node long, weight long")
    want = dense_shares(weights)
    for block_nodes in (16, 256):
        found = {(r.from_node // 7, r.to_node // 7): r.share for r in walk_shares(links, block_nodes=block_nodes).collect()}
        assert set(found) == {(a, b) for a in range(size) for b in range(size) if (a < 40) == (b < 40)}
        assert all(share == pytest.approx(want[pair], rel=1e-4) for pair, share in found.items())


def test_related_items_of_few_purchases(spark):
    bought = [(1, 10), (1, 20), (2, 20), (2, 30), (3, 30), (3, 40), (4, 20), (4, 10), (4, 10), (5, 50), (6, 60), (6, 70), (7, None), (7, 99), (7, 10)]
    rows = [(k, p, i, Decimal(1), DAY, DAY) for k, (p, i) in enumerate(bought)]
    rows += [(100, 5, 10, Decimal(0), DAY, DAY), (101, 5, 20, None, DAY, DAY), (102, 5, 30, Decimal(-4), DAY, DAY)]
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    items = spark.createDataFrame([(k, None) for k in (10, 20, 30, 40, 50, 60, 70, 80)], SCHEMAS["game_items"])
    codes = [10, 20, 30, 40, 60, 70]
    weights = np.zeros((6, 6))
    for a, b, weight in ((0, 1, 2), (1, 2, 1), (2, 3, 1), (4, 5, 1)):
        weights[a, b] = weights[b, a] = weight
    want = dense_shares(weights)
    np.fill_diagonal(want, 0)
    closeness = want / (want.sum(axis=0) / 5)
    got = related.related_items(purchases, items).collect()
    assert {(r.from_item, r.item_code) for r in got} == {(a, b) for a in codes for b in codes if a != b and (a < 50) == (b < 50)}
    for r in got:
        a, b = codes.index(r.from_item), codes.index(r.item_code)
        assert (r.score, r.closeness) == pytest.approx((want[a, b], closeness[a, b]), rel=1e-4)
    for code in codes:
        mine = sorted((r for r in got if r.from_item == code), key=lambda r: r.pos)
        assert [r.pos for r in mine] == list(range(1, len(mine) + 1))
        assert mine == sorted(mine, key=lambda r: (-r.closeness, r.item_code))
    assert related.related_items(purchases.limit(0), items).count() == 0


def test_related_items_of_the_given_tables(spark):
    got = related.related_items_job(spark, data_dir("sf0.001")).toPandas()
    assert len(got) and not got.duplicated(["from_item", "item_code"]).any() and got["score"].between(0, 1).all()
    assert [str(x) for x in got.dtypes] == ["int64", "int64", "float64", "float64", "int32"]
