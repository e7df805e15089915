"""Purchase sequences against a plain search over every player's purchases."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from tallyframe.plans.game.sequences import purchase_sequences, purchase_sequences_job
from tallyframe.sources.schemas import SCHEMAS

from .conftest import data_dir

DAY = dt.datetime(2024, 3, 1, 12)


def plain(rows, items, min_share):
    """All sequences of each player, by trying every item after every sequence made so far."""
    baskets = {}
    for _, player, item, amount, at, _ in rows:
        if item in items and amount is not None and amount > 0:
            baskets.setdefault(player, set()).add((at, item))

    def makes(basket, wanted):
        now = dt.datetime.min
        for item in wanted:
            later = [at for at, code in basket if code == item and at > now]
            if not later:
                return False
            now = min(later)
        return True

    known, result = {(): len(baskets)}, {}
    while known:
        counts = Counter({(*s, i): sum(makes(b, (*s, i)) for b in baskets.values()) for s in known for i in items})
        counts = {s: n for s, n in counts.items() if n / len(baskets) >= min_share}
        result |= {s: (n, n / len(baskets), n / known[s[:-1]]) for s, n in counts.items() if len(s) > 1}
        known = counts
    return result


@pytest.mark.parametrize("rows_per_range", ["2000000", "40"])
def test_equals_a_plain_search(spark, rows_per_range):
    rng, rows = random.Random(5), []
    for player in range(30):
        for _ in range(120 if player == 0 else rng.randint(0, 9)):  # the first player has far more than the others
            rows.append((len(rows), player, rng.choice([1, 1, 2, 3, 4, 9, None]), Decimal(rng.choice([0, 1, 5, 5])),
                         DAY + dt.timedelta(hours=rng.randint(0, 40)), DAY))
    rows += rows[:50]
    items = [1, 2, 3, 4]
    spark.conf.set("spark.tallyframe.rowsPerBucket", rows_per_range)
    try:
        found = purchase_sequences(spark.createDataFrame(rows, SCHEMAS["purchases"]),
                                   spark.createDataFrame([(i, "x") for i in items], SCHEMAS["game_items"]), 0.1).collect()
    finally:
        spark.conf.unset("spark.tallyframe.rowsPerBucket")
    want = plain(rows, items, 0.1)
    assert len(found) == len(want) > 20 and max(map(len, want)) > 2
    assert {tuple(r.items): tuple(r)[1:] for r in found} == want


def test_no_purchases(spark):
    found = purchase_sequences(spark.createDataFrame([], SCHEMAS["purchases"]), spark.createDataFrame([(1, "x")], SCHEMAS["game_items"]))
    assert found.count() == 0 and found.columns == ["items", "players", "share", "follow_share"]


def test_leaving_an_item_out_never_lowers_players(spark):
    players = {tuple(r["items"]): r.players for r in purchase_sequences_job(spark, data_dir("sf0.01")).collect()}
    assert players
    for sequence, count in players.items():
        for k in range(len(sequence)):
            shorter = sequence[:k] + sequence[k + 1:]
            assert len(shorter) < 2 or players[shorter] >= count
