"""Approximate reports checked against exact counts, and the association test against a
direct computation."""

import math
import unicodedata

import duckdb
import pytest

from tallyframe.plans import education, game, realty
from tallyframe.plans.game import chi_square_tail

from .conftest import data_dir
from .oracle import duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_daily_distinct_buyers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = {r.day: (r.approx_buyers, r.purchases) for r in game.approx_daily_distinct_buyers_job(spark, folder).collect()}
    exact = duck(folder).execute("""SELECT purchased_at::DATE, COUNT(DISTINCT player_id), COUNT(*)
        FROM (SELECT DISTINCT * FROM purchases WHERE amount > 0) GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for day, buyers, rows in exact:
        approx, purchases = got[day]
        assert purchases == rows and abs(approx - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_students_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = {r.course_id: (r.approx_enrolled, r.approx_submitters)
           for r in education.approx_distinct_students_by_course_job(spark, folder).collect()}
    exact = duck(folder).execute("""
        WITH s AS (SELECT DISTINCT s.student_id, l.course_id FROM homework_done s
                   JOIN homework_links l ON l.homework_id = s.homework_id WHERE l.course_id IS NOT NULL)
        SELECT e.course_id, COUNT(DISTINCT e.student_id),
               (SELECT COUNT(DISTINCT student_id) FROM s WHERE s.course_id = e.course_id)
        FROM enrolments e GROUP BY e.course_id""").fetchall()
    assert len(got) == len(exact)
    for course, enrolled, submitters in exact:
        a, b = got[course]
        assert abs(a - enrolled) <= 0.05 * enrolled and abs(b - submitters) <= 0.05 * submitters
        assert (b == 0) == (submitters == 0)


def _rank_ok(values, v, target):
    # some occurrence of v sits within the allowed distance of the target rank
    lo = values.index(v) + 1
    hi = len(values) - values[::-1].index(v)
    tol = max(1, 0.01 * len(values))
    return lo - tol <= target <= hi + tol


@pytest.mark.parametrize("scale", SCALES)
def test_amount_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    got = game.approx_amount_quantiles_job(spark, folder).collect()
    rows = duck(folder).execute("""
        SELECT r.race, p.amount FROM (SELECT DISTINCT * FROM purchases WHERE amount > 0) p
        JOIN players pl ON pl.player_id = p.player_id LEFT JOIN races r ON r.race_id = pl.race_id""").fetchall()
    groups = {}
    for race, amount in rows:
        groups.setdefault(race, []).append(amount)
    assert len(got) == 6 * len(groups)
    for r in got:
        values = sorted(groups[r.race])
        assert r.amounts == len(values)
        assert _rank_ok(values, r.approx_value, math.ceil(r.p * len(values)))


@pytest.mark.parametrize("scale", SCALES)
def test_unit_price_median_within_rank_error(spark, scale):
    folder = data_dir(scale)
    got = realty.approx_unit_price_median_by_town_job(spark, folder).collect()
    rows = duck(folder).execute("""
        SELECT t.city, l.last_price::DOUBLE / f.total_area FROM (SELECT DISTINCT * FROM listings) l
        JOIN flats f ON f.flat_id = l.flat_id LEFT JOIN towns t ON t.city_id = f.city_id
        WHERE l.last_price IS NOT NULL AND f.total_area > 0""").fetchall()
    groups = {}
    for city, v in rows:
        groups.setdefault(city, []).append(v)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[r.city])
        assert r.listings == len(values)
        assert _rank_ok(values, r.approx_median, math.ceil(0.5 * len(values)))


@pytest.mark.parametrize("scale", SCALES)
def test_top_items_report_every_heavy_item(spark, scale):
    folder = data_dir(scale)
    got = {r.item_code: r.approx_sales for r in game.approx_top_items_job(spark, folder).collect()}
    exact = duck(folder).execute("""SELECT item_code, COUNT(*), SUM(COUNT(*)) OVER () FROM
        (SELECT DISTINCT * FROM purchases WHERE amount > 0) GROUP BY item_code""").fetchall()
    for item, sales, total in exact:
        if sales >= 0.01 * total:
            assert item in got and abs(got[item] - sales) <= 0.001 * total
        if sales < 0.009 * total:
            assert item not in got


def test_chi_square_tail_known_values(spark):
    assert chi_square_tail(spark, 3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi_square_tail(spark, 11.070497693516351, 5) == pytest.approx(0.05, rel=1e-9)
    assert chi_square_tail(spark, 0.0, 3) == 1.0
    for x in (0.5, 3.0, 12.0, 40.0, 90.0):
        for dof in (2, 4, 8, 20):
            # for even dof the tail is exp(-x/2) * sum_{k < dof/2} (x/2)^k / k!
            closed = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dof // 2))
            assert chi_square_tail(spark, x, dof) == pytest.approx(closed, rel=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_race_payer_association_matches_direct_computation(spark, scale):
    folder = data_dir(scale)
    got = game.race_payer_association_job(spark, folder).first()
    cells = duck(folder).execute("""SELECT r.race, p.payer, COUNT(*) FROM players p
        JOIN races r ON r.race_id = p.race_id GROUP BY 1, 2""").fetchall()
    names = sorted({c[0] for c in cells})
    flags = sorted({c[1] for c in cells})
    obs = {(a, b): n for a, b, n in cells}
    total = sum(obs.values())
    rows = {a: sum(obs.get((a, b), 0) for b in flags) for a in names}
    cols = {b: sum(obs.get((a, b), 0) for a in names) for b in flags}
    stat = sum((obs.get((a, b), 0) - rows[a] * cols[b] / total) ** 2 / (rows[a] * cols[b] / total)
               for a in names for b in flags)
    assert got.players == total and got.dof == (len(names) - 1) * (len(flags) - 1)
    assert got.statistic == pytest.approx(stat, rel=1e-9)
    assert got.p_value == pytest.approx(chi_square_tail(spark, stat, got.dof), rel=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_surname_groups_match_python_normalisation(spark, scale):
    folder = data_dir(scale)
    got = {(r.norm_name, r.city): (r.students, r.spellings)
           for r in education.student_surname_groups_job(spark, folder).collect()}
    rows = duckdb.sql(f"SELECT last_name, city FROM '{folder}/students.parquet'").fetchall()
    groups = {}
    for name, city in rows:
        if name is None:
            continue
        norm = unicodedata.normalize("NFC", " ".join(name.split())).lower()
        if norm:
            groups.setdefault((norm, city), []).append(name)
    expect = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2}
    assert got == expect


def test_association_without_players(spark):
    players, races = (spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("players", "races"))
    got = game.race_payer_association(players.limit(0), races).first()
    assert (got.players, got.statistic, got.p_value) == (0, None, None)
