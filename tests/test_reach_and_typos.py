import datetime as dt
import itertools
from decimal import Decimal

from tallyframe.plans.education.typos import surname_typo_pairs
from tallyframe.plans.game import reach
from tallyframe.sources.schemas import SCHEMAS

from .conftest import data_dir
from .oracle import duck


def test_ranges_match_exact_counts(spark):
    folder = data_dir("sf0.01")
    found = {(r.first_day, r.last_day): r for r in reach.buyers_in_date_ranges_job(spark, folder).collect()}
    want = duck(folder).execute("""
        WITH p AS (SELECT DISTINCT transaction_id, player_id, CAST(purchased_at AS DATE) AS day FROM purchases WHERE amount > 0),
        r AS (SELECT day - n + 1 AS first_day, day AS last_day FROM (SELECT DISTINCT day FROM p), (VALUES (7), (30)) v(n))
        SELECT CAST(first_day AS DATE), last_day, count(DISTINCT player_id), count(*) FROM r JOIN p ON day BETWEEN first_day AND last_day GROUP BY 1, 2""").fetchall()
    assert len(found) == len(want)
    for first, last, buyers, purchases in want:
        row = found[first, last]
        assert row.purchases == purchases and abs(row.approx_buyers - buyers) <= 0.05 * buyers


def test_days_are_added_and_replaced_alone(spark, tmp_path):
    def day(n, players):
        at = dt.datetime(2024, 1, n, 8)
        return spark.createDataFrame([(100 * n + k, p, 1, Decimal(1), at, at) for k, p in enumerate(players)], SCHEMAS["purchases"])

    for n, players in ((3, [1, 2]), (1, [1]), (3, [2, 4, 4])):  # the third day is delivered twice
        path = reach.store_days(day(n, players), str(tmp_path))
    days = [(dt.date(2024, 1, a), dt.date(2024, 1, b)) for a, b in ((1, 3), (3, 3), (2, 2), (3, 1), (1, 3))]
    found = reach.buyers_in_date_ranges(spark.read.parquet(path), spark.createDataFrame(days, "first_day date, last_day date")).collect()
    assert {(r.first_day.day, r.last_day.day): (r.approx_buyers, r.purchases) for r in found} == {(1, 3): (3, 4), (3, 3): (2, 3), (2, 2): (0, 0), (3, 1): (0, 0)}
    assert len(found) == 4


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_typo_pairs_match_comparison_of_all_names(spark):
    # Made-up surnames with typing errors, Latin letters and feminine forms.
    names = ["Иванов", "иванова", "Ивонов", " ИВАНОВ ", "Ивaнов", "Ванов", "Петров", "Петрв", "Пётров", "Ли", "Л", "Ни", "Я", "", None, "Иваннов", "ааа", "аа", "ба"]
    rows = [(k, name, city) for k, (name, city) in enumerate(itertools.product(names, ["Омск", None]))] + [(99, "Петроф", "Тверь")]
    table = spark.createDataFrame(rows, SCHEMAS["students"])
    for most in (1, 2):
        want = set()
        for city in ("Омск", None, "Тверь"):
            known = {}
            for _, name, place in rows:
                if place == city and name:
                    known[name.strip().lower()] = known.get(name.strip().lower(), 0) + 1
            want |= {(city, a, b, edits(a, b), known[a], known[b]) for a in known for b in known
                     if a < b and edits(a, b) <= most and b != a + "а"}
        found = surname_typo_pairs(table, most)
        assert {tuple(r) for r in found.collect()} == want and found.count() == len(want) and want
