"""Small hand-computed cases, one per behaviour the reports must keep."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import full_month_field
from tallyframe.operators import attach_child_count
from tallyframe.plans import education, game, realty
from tallyframe.sources.schemas import SCHEMAS

D = dt.datetime(2024, 1, 1, 12)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def buy(tid, player, amount, when=D, item=1):
    return (tid, player, item, None if amount is None else Decimal(str(amount)), when, when)


def test_buyer_share_counts_any_purchase_row(spark):
    players = frame(spark, "players", [(1, 1, 1, D), (2, 1, 1, D), (3, 0, 1, D)])
    races = frame(spark, "races", [(1, "elf")])
    purchases = frame(spark, "purchases", [buy(1, 3, 0)])
    row = game.buyer_share_by_race(players, purchases, races).first()
    assert (row.race, row.all_players_events, row.all_players) == ("elf", 1, 3)


def test_payer_activity_counts_buyers_only(spark):
    players = frame(spark, "players", [(1, 0, 1, D), (2, 0, 1, D)])
    purchases = frame(spark, "purchases", [buy(1, 1, 10), buy(2, 1, 30)])
    rows = game.payer_activity(players, purchases).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 2.0, 40.0)]


def test_item_popularity_collapses_equal_names(spark):
    items = frame(spark, "game_items", [(1, "sword"), (2, "sword"), (3, "shield")])
    players = frame(spark, "players", [(i, 0, 1, D) for i in range(1, 4)])
    purchases = frame(spark, "purchases", [buy(1, 1, 5, item=1), buy(2, 2, 5, item=2), buy(3, 3, 5, item=3)])
    rows = game.item_popularity(items, purchases, players).collect()
    assert sorted((r.game_items, r.count_items, r.proc_items) for r in rows) == [("shield", 1, 0.5), ("sword", 1, 0.5)]


def test_race_activity_divides_by_all_registered_players(spark):
    players = frame(spark, "players", [(1, 1, 1, D), (2, 1, 1, D), (3, 0, 1, D), (4, 0, 1, D)])
    races = frame(spark, "races", [(1, "orc")])
    purchases = frame(spark, "purchases", [buy(1, 1, 10), buy(2, 1, 30)])
    r = game.race_activity(players, purchases, races).first()
    assert (r.proc_events_players, r.proc_payer_players, r.avg_sum_ords, r.avg_ords, r.avg_amount) == \
        (0.25, 0.25, 10.0, 0.5, 20.0)


def test_race_ids_with_equal_name_and_head_count_pool(spark):
    players = frame(spark, "players", [(1, 1, 1, D), (2, 0, 2, D)])
    races = frame(spark, "races", [(1, "human"), (2, "human")])
    purchases = frame(spark, "purchases", [buy(1, 1, 10), buy(2, 2, 20)])
    rows = game.race_activity(players, purchases, races).collect()
    assert len(rows) == 1 and rows[0].all_players == 1 and rows[0].proc_events_players == 2.0


def test_purchase_frequency_uses_all_events_for_gaps(spark):
    players = frame(spark, "players", [(1, 1, 1, D), (2, 0, 1, D)])
    rows = [buy(i, 1, 1, dt.datetime(2024, 1, i, 9)) for i in range(1, 26)]
    rows.append(buy(100, 1, 0, dt.datetime(2024, 1, 31, 9)))
    rows += [buy(200 + i, 2, 1, dt.datetime(2024, 1, i, 9)) for i in range(1, 25)]
    rows.append(buy(300, 2, 0, dt.datetime(2024, 1, 30, 9)))
    out = game.purchase_frequency(players, frame(spark, "purchases", rows)).collect()
    assert len(out) == 1
    assert (out[0].all_players, out[0].avg_ords, out[0].avg_days) == (1, 25.0, pytest.approx(30 / 25))


@pytest.mark.parametrize("joined,months", [
    ("2024-02-15", 0), ("2024-02-14", 1), ("2023-03-15", 0), ("2023-01-10", 2), ("2024-06-01", 0), (None, 0)])
def test_full_month_field(spark, joined, months):
    df = spark.createDataFrame([(joined,)], "j string")
    assert df.select(full_month_field(F.col("j").cast("date"), F.lit("2024-03-15").cast("date"))).first()[0] == months


def test_enrolment_mart_counts_joined_rows(spark):
    enrol = frame(spark, "enrolments", [(1, 5, 1, D), (1, 5, 1, D)])
    courses = frame(spark, "courses", [(5, "c", 1, "s", "t", "ct", "2024-01-01 10:00:00")])
    students = frame(spark, "students", [(1, "Doe", "X")])
    done = frame(spark, "homework_done", [(9, 1, 77, D)])
    links = frame(spark, "homework_links", [(77, 1, 5), (77, 2, 5)])
    rows = education.enrolment_mart(enrol, courses, students, done, links, "2024-03-15").collect()
    assert len(rows) == 1 and rows[0].count_done_homework == 4


def test_child_count_with_fanout(spark):
    parent = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (2, 5, "c"), (3, 5, "d")], "s int, c int, note string")
    child = spark.createDataFrame([(1, 5), (1, 5), (1, 5), (2, 5), (4, 5)], "s int, c int")
    for fanout, want in ((False, {"a": 3, "b": 3, "c": 1, "d": 0}), (True, {"a": 6, "b": 6, "c": 1, "d": 0})):
        assert {r.note: r.n for r in attach_child_count(parent, child, ["s", "c"], "n", fanout).collect()} == want


def _pad_flats(start=10_000):
    # made-up extreme flats that only widen the trimming bounds
    pads = [(start + i, "PAD", "t", 1000.0 + i, 50 + i, 50 + i, 10.0 + i) for i in range(300)]
    pads += [(start + 1000 + i, "PAD", "t", 1000.0, 50, 50, 0.01) for i in range(10)]
    return pads


def _flat(fid, city="C1", area=50.0):
    return (fid, city, "t", area, 2, 1, 2.7)


def _listing(fid, day, days, price=Decimal("5000.00")):
    return (fid, day, days, price)


@pytest.mark.parametrize("days,band", [
    (0.0, None), (1.0, "До месяца"), (30.0, "До месяца"), (30.5, None), (31.0, "До трёх месяцев"),
    (90.0, "До трёх месяцев"), (91.0, "Менее полугода"), (180.0, "Менее полугода"), (180.5, "Более полугода"),
    (None, "Ещё актуально")])
def test_exposure_bands(spark, days, band):
    df = spark.createDataFrame([(days,)], "d double")
    assert df.select(realty.exposure_band(F.col("d"))).first()[0] == band


def test_segments_count_null_price_as_zero_and_null_city_as_region(spark):
    flats = frame(spark, "flats", _pad_flats() + [_flat(1, None), _flat(2, None)])
    listings = frame(spark, "listings", [_listing(1, dt.date(2016, 1, 1), 10.0, Decimal("5000.00")),
                                         _listing(2, dt.date(2016, 1, 1), 10.0, None)])
    rows = realty.exposure_segments(flats, listings).collect()
    assert [(r.name_city, r.active, r.count_ads, r.avg_price) for r in rows] == [("ЛенОбл", "До месяца", 2, 50.0)]
    season = realty.seasonality(flats, listings).collect()
    assert [(r.month, r.avg_price) for r in season] == [(1, 100.0)]


def test_seasonality_pools_years_and_counts_late_closings(spark):
    flats = frame(spark, "flats", _pad_flats() + [_flat(1), _flat(2)])
    listings = frame(spark, "listings", [_listing(1, dt.date(2018, 12, 20), 20.0),
                                         _listing(2, dt.date(2017, 1, 5), None)])
    rows = {r.month: (r.count_ads, r.count_end_ads, r.diff) for r in realty.seasonality(flats, listings).collect()}
    assert rows == {1: (1, 1, 1.0), 12: (1, None, None)}


def test_town_ranking_thresholds_and_unnamed_town(spark):
    flats, listings, fid = _pad_flats(), [], 0
    for city, closed, still in [("A", 20, 20), ("B", 19, 5), ("ZZ", 20, 0)]:
        for i in range(closed + still):
            fid += 1
            flats.append(_flat(fid, city))
            listings.append(_listing(fid, dt.date(2016, 3, 1), 40.0 if i < closed else None))
    towns = frame(spark, "towns", [("A", "Alpha"), ("B", "Beta")])
    rows = realty.town_ranking(frame(spark, "flats", flats), frame(spark, "listings", listings), towns).collect()
    got = {r.city: (r.count_ads, r.prec_end_ads) for r in rows}
    assert got == {"Alpha": (20, 1.0), None: (20, 0.0)}


def test_median_kinds(spark):
    purchases = frame(spark, "purchases", [buy(i, 1, v) for i, v in enumerate([1, 2, 3, 4, None])])
    g = game.amount_profile(purchases).first()
    assert (g.count_orders, g.mediana, round(g.stand_dev, 4)) == (5, Decimal("2.00"), 1.291)
    listings = frame(spark, "listings", [(i, dt.date(2016, 1, 1), v, None) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None])])
    assert realty.exposure_profile(listings).first().mediana == 2.5


def test_reports_on_empty_input(spark):
    players = frame(spark, "players", [])
    purchases = frame(spark, "purchases", [])
    races = frame(spark, "races", [])
    assert tuple(game.payer_share(players).first()) == (0, 0, None)
    assert tuple(game.amount_profile(purchases).first()) == (0, None, None, None, None, None, None)
    assert game.purchase_frequency(players, purchases).count() == 0
    assert game.buyer_share_by_race(players, purchases, races).count() == 0
    flats, listings = frame(spark, "flats", []), frame(spark, "listings", [])
    assert tuple(realty.flat_outlier_bounds(flats).first()) == (None,) * 5
    assert realty.exposure_segments(flats, listings).count() == 0


def test_retention_counts_each_player_once_per_month(spark):
    players = frame(spark, "players", [(1, 0, 1, dt.datetime(2024, 1, 15)), (2, 0, 1, dt.datetime(2024, 1, 2))])
    purchases = frame(spark, "purchases", [
        buy(1, 1, 10, dt.datetime(2024, 1, 20)), buy(2, 1, 10, dt.datetime(2024, 1, 21)),
        buy(3, 1, 5, dt.datetime(2024, 3, 1)), buy(4, 2, -3, dt.datetime(2024, 3, 2)),
        buy(5, 1, 1, dt.datetime(2023, 12, 31)), buy(6, 9, 7, dt.datetime(2024, 1, 20))])
    got = {r.months_since: (r.cohort_players, r.active_players, r.retention)
           for r in game.retention_by_cohort(players, purchases).collect()}
    # the refund (player 2) and the unknown player 9 are not activity; December is one month early
    assert got == {0: (2, 1, 0.5), 2: (2, 1, 0.5), -1: (2, 1, 0.5)}


def test_completion_funnel_stages(spark):
    links = frame(spark, "homework_links", [(10, 1, 1), (10, 2, 1), (11, 3, 1), (12, 4, 1), (20, 5, 2)])
    enrolments = frame(spark, "enrolments", [(s, 1, 1, D) for s in (1, 2, 3, 4)] + [(1, 1, 1, D), (5, 3, 1, D)])
    done = frame(spark, "homework_done", [
        (1, 1, 10, D), (2, 1, 11, D), (3, 1, 12, D), (4, 2, 10, D), (5, 2, 10, D),
        (6, 4, 11, D), (7, 4, 12, D), (8, 3, 20, D)])
    got = {r.course_id: tuple(r)[1:] for r in education.course_completion_funnel(enrolments, done, links).collect()}
    # course 1: homework 10, 11, 12; student 2 did one of three twice, student 3 only another course's
    # homework; course 3 has no homework, so nobody reaches half or all of it
    assert got == {1: (3, 4, 3, 2, 1), 3: (0, 1, 0, 0, 0)}


def test_price_bands_are_half_open(spark):
    flats = frame(spark, "flats", [_flat(1, "A", 10.0), _flat(2, "A", 10.0), _flat(3, "A", 0.0), _flat(4, None, 10.0),
                                   _flat(5, "A", 10.0)])
    listings = frame(spark, "listings", [
        (1, dt.date(2016, 1, 1), None, Decimal("500000")), (2, dt.date(2016, 1, 1), None, Decimal("499999.99")),
        (3, dt.date(2016, 1, 1), None, Decimal("100")), (4, dt.date(2016, 1, 1), None, Decimal("2000000")),
        (5, dt.date(2016, 1, 1), None, None)])
    towns = frame(spark, "towns", [("A", "Alpha")])
    got = {(r.city, r.price_band): (r.listings, r.share_of_town)
           for r in realty.price_bands(flats, listings, towns).collect()}
    # a zero area or a missing price has no unit price; exactly 50 000 opens the second band
    assert got == {("Alpha", "50k to 75k"): (1, 0.5), ("Alpha", "under 50k"): (1, 0.5),
                   (None, "150k and more"): (1, 1.0)}


def test_bands_and_labels_of_listing_segments_are_parameters(spark):
    flats = spark.createDataFrame(
        [(k, "AAAA" if k % 2 else "BBBB", 40.0 + k % 5, 1 + k % 3, k % 3, 2.5 + k % 5 / 10) for k in range(400)],
        "flat_id long, city_id string, total_area double, rooms int, balcony int, ceiling_height double")
    listings = flats.selectExpr("flat_id", "date'2016-05-01' as first_day_exposition",
                                "if(flat_id % 4 < 2, 5.0D, null) as days_exposition", "cast(100 as decimal(18,2)) as last_price")
    rows = realty.exposure_segments(flats, listings, metro_id="AAAA", labels=("town", "country"), bands=[(1, 10, "quick")],
                                    still_listed="open").collect()
    assert {(r.name_city, r.active) for r in rows} == {(a, b) for a in ("town", "country") for b in ("quick", "open")}
