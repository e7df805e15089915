"""Expected spend, on purchases made up so that the right answer is known."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.plans.models import forecast
from tallyframe.sources import read_written
from tallyframe.sources.schemas import SCHEMAS
from tallyframe.sources.sinks import table_location

from .conftest import data_dir

START = dt.datetime(2023, 1, 1)


def test_steady_spenders_keep_their_spend(spark):
    players = spark.range(1000).select(F.col("id").alias("player_id"), F.lit(1).alias("race_id"), F.lit(1).alias("payer"), F.lit(START).alias("registered_at"))
    day = F.timestamp_add("DAY", F.col("day").cast("int"), F.lit(START + dt.timedelta(days=100, hours=5)))
    amount = F.round(F.exp(F.col("player_id") % 97 / 12), 2).cast("decimal(18,2)")  # from 1 to about 3,000 a day
    purchases = players.join(spark.range(360).withColumnRenamed("id", "day")).select("player_id", amount.alias("amount"), day.alias("purchased_at"))
    rows, quality = forecast.spend_forecast(players, purchases)
    found = rows.orderBy("player_id").toPandas()
    last, expected = found["last_spend"].astype(float).to_numpy(), found["expected_spend"].to_numpy()
    assert len(found) == 1000 and expected.sum() == pytest.approx(last.sum(), rel=0.02)
    bigger = last[:, None] >= 2 * last[None, :]
    assert (expected[:, None] > expected[None, :])[bigger].mean() > 0.99
    assert quality.first().mean_error < 0.02 * last.mean()


def test_weights_equal_a_plain_solution():
    rng = np.random.default_rng(2)
    x = rng.random((200, 4))
    y = x @ [1.0, 0.0, 2.0, 0.5] + rng.normal(size=200) * 0.01 - 0.3 * x[:, 1]
    weights = forecast._least_squares(x.T @ x, x.T @ y)
    assert weights[1] == 0 and weights.min() >= 0
    used = [0, 2, 3]
    assert weights[used] == pytest.approx(np.linalg.lstsq(x[:, used], y, rcond=None)[0])


def test_few_purchases_and_none(spark):
    day = dt.datetime(2024, 5, 31, 23)
    players = spark.createDataFrame([(1, 0, 1, START), (2, 0, None, START), (3, None, 0, None), (4, 0, 0, day)], SCHEMAS["players"])
    bought = [(1, "5.50", 0), (1, "4.50", 29), (1, "100", 30), (2, "-3", 1), (2, None, 1), (9, "7", 2), (2, "8", 400), (1, "9", -1)]
    purchases = spark.createDataFrame([(k, p, 1, amount and Decimal(amount), day - dt.timedelta(days=age), day) for k, (p, amount, age) in enumerate(bought)],
                                      SCHEMAS["purchases"])
    got = {r.player_id: r for r in forecast.spend_forecast(players, purchases, as_of=day.date())[0].collect()}
    assert {k: r.last_spend for k, r in got.items()} == {1: 10, 2: 0, 3: 0, 4: 0}
    assert all(r.expected_spend >= 0 and np.isfinite(r.expected_spend) for r in got.values())
    none = forecast.spend_forecast(players, purchases.limit(0))[0].collect()
    assert len(none) == 4 and all((r.last_spend, r.expected_spend) == (0, 0) for r in none)


def test_forecast_of_the_given_tables(spark):
    rows = forecast.spend_forecast_job(spark, data_dir("sf0.01"))
    assert [t for _, t in rows.dtypes] == ["bigint", "decimal(28,2)", "double"]
    count, last, expected, least = rows.agg(F.count("expected_spend"), F.sum("last_spend"), F.sum("expected_spend"), F.min("expected_spend")).first()
    assert count == spark.read.parquet(f"{data_dir('sf0.01')}/players.parquet").count() and least >= 0 and expected > 0.3 * float(last)
    report = read_written(spark, table_location(spark, forecast.QUALITY_TABLE)).first()
    assert report.mean_error < report.mean_error_of_last
