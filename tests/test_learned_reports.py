"""Recommendations and dropout risk, on rows made up so that the right answer is known."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tallyframe.plans.models import dropout, recommendations
from tallyframe.sources import read_written
from tallyframe.sources.schemas import SCHEMAS
from tallyframe.sources.sinks import table_location

from .conftest import data_dir

DAY = dt.datetime(2024, 3, 1, 12)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def group_purchases(groups, players, items, seed=3):
    """Each player buys some items of their own group's set only."""
    rng, rows = random.Random(seed), []
    for player in range(players):
        for item in rng.sample(range(items), rng.randint(2, items - 1)):
            rows += [(len(rows) + k, player << 33, (player % groups) * 100 + item, Decimal(1), DAY, DAY) for k in range(rng.randint(1, 3))]
    return rows


def test_buyers_get_items_of_their_own_group(spark):
    rows = group_purchases(12, 480, 8)
    rows += [(10**6, 999, 0, Decimal(5), DAY, DAY), (10**6 + 1, 0, 5555, Decimal(5), DAY, DAY), (10**6 + 2, 7 << 33, 0, Decimal(0), DAY, DAY)]
    players = frame(spark, "players", [(k << 33, 0, 1, DAY) for k in range(500)])
    items = frame(spark, "game_items", [(g * 100 + k, None) for g in range(12) for k in range(9)])  # one of each nine isn't sold
    for block in (4096, 13):
        found = recommendations.item_recommendations(frame(spark, "purchases", rows), players, items, block_items=block).collect()
        had = {(r[1], r[2]) for r in rows if r[3] > 0}
        assert len(found) == 4800 and len({(r.player_id, r.item_code) for r in found}) == 4800
        assert not had & {(r.player_id, r.item_code) for r in found} and all(r.item_code % 100 < 8 for r in found)
        first = [r for r in found if r.pos == 1]
        assert len(first) == 480 and sum((r.player_id >> 33) % 12 == r.item_code // 100 for r in first) >= 0.95 * 480
        scores = {(r.player_id, r.pos): r.score for r in found}
        assert all(scores[p, k] >= scores[p, k + 1] for p, k in scores if k < 10)


def test_few_items_and_no_purchases(spark):
    players, items = frame(spark, "players", [(1, 0, 1, DAY), (2, 0, 1, DAY)]), frame(spark, "game_items", [(1, "a"), (2, "b"), (3, "c")])
    rows = [(k, p, i, Decimal(2), DAY, DAY) for k, (p, i) in enumerate([(1, 1), (1, 2), (2, 2), (2, 3)])]
    found = recommendations.item_recommendations(frame(spark, "purchases", rows), players, items).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(1, 1, 3), (2, 1, 1)]
    assert recommendations.item_recommendations(frame(spark, "purchases", []), players, items).count() == 0


def test_buyers_factors_go_to_few_blocks_of_items(spark, monkeypatch):
    fitted = []

    class Watched(recommendations.ALS):
        def fit(self, ratings):
            fitted.append(self.getNumItemBlocks())
            return super().fit(ratings)

    monkeypatch.setattr(recommendations, "ALS", Watched)
    players, items = frame(spark, "players", [(1, 0, 1, DAY), (2, 0, 1, DAY)]), frame(spark, "game_items", [(k, "a") for k in range(12)])
    rows = [(k, k % 2 + 1, k % 11, Decimal(2), DAY, DAY) for k in range(20)]
    recommendations.item_recommendations(frame(spark, "purchases", rows), players, items)
    assert fitted == [3]


def test_those_without_homework_have_the_higher_risk(spark):
    enrolments, done = [], []
    for student in range(400):
        for course in range(3):
            works = (student * 7 + course * 3) % 10 < 7
            enrolments += [(student, course, 1 - int(works), DAY), (student, course, int(works), DAY + dt.timedelta(days=1))]
            if works:
                done += [(len(done) + k, student, course * 10 + k, DAY + dt.timedelta(days=3 + k)) for k in range(2)]
    links = frame(spark, "homework_links", [(c * 10 + k, lesson, c) for c in range(3) for k in range(2) for lesson in (1, 2)])
    features = dropout.enrolment_features(
        frame(spark, "enrolments", enrolments), frame(spark, "students", [(k, "x", None) for k in range(390)]),
        frame(spark, "courses", [(0, "a", 1, "s", "t", None, "2024-01-01 00:00:00"), (1, "b", None, None, None, "c", "soon")]),
        frame(spark, "homework_done", done), links)
    scored, quality = dropout.dropout_risk(features)
    means = {r.dropped: r.risk for r in scored.groupBy("dropped").agg(F.avg("risk").alias("risk")).collect()}
    share, risk, rows, lowest = scored.agg(F.avg("dropped"), F.avg("risk"), F.count("risk"), F.min("risk")).first()
    assert rows == 1200 and abs(share - 0.3) < 0.01 and abs(risk - share) < 0.05 and means[1] > 0.9 > 0.1 > means[0] and lowest >= 0
    assert quality.first().auc > 0.99


def test_everyone_stays(spark):
    features = dropout.enrolment_features(*(frame(spark, name, rows) for name, rows in {
        "enrolments": [(1, 1, 1, DAY), (1, 1, 1, DAY), (2, 1, 1, DAY)], "students": [], "courses": [], "homework_done": [], "homework_links": []}.items()))
    assert [tuple(r) for r in dropout.dropout_risk(features)[0].orderBy("student_id").collect()] == [(1, 1, 0, 0.0), (2, 1, 0, 0.0)]


def test_risk_of_the_given_tables(spark):
    scored = dropout.dropout_risk_job(spark, data_dir("sf0.01"))
    rows, share, risk, null = scored.agg(F.count("*"), F.avg("dropped"), F.avg("risk"), F.count_if(F.col("risk").isNull())).first()
    pairs = spark.read.parquet(f"{data_dir('sf0.01')}/enrolments.parquet").select("student_id", "course_id").distinct().count()
    assert (rows, null) == (pairs, 0) and abs(share - risk) < 0.05
    report = read_written(spark, table_location(spark, dropout.QUALITY_TABLE)).first()
    assert report.enrolments > 500 and 0 <= report.auc <= 1 and report.squared_error < report.mean_squared_error * 1.05
