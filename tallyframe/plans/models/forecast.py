"""What each player will spend in the days to come."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...session import stage_table
from ...sources import Tables, write_table
from .._common import positive

QUALITY_TABLE = "player_spend_forecast_quality"
PERIODS = 8  # periods of history: six to learn from, before each of the two that are estimated


def spend_by_period(players: DataFrame, purchases: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """One row per player with ``spend_k`` and ``sales_k`` of the latest ``PERIODS`` periods of ``horizon`` days.

    Period 0 ends with ``as_of``. ``age`` is the number of periods since registration, 0 if that is unknown.
    """
    day = F.lit(as_of)
    period = F.floor(F.datediff(day, F.col("purchased_at").cast("date")) / horizon)
    sums = [column for k in range(PERIODS) for column in (
        F.sum(F.when(F.col("_period") == k, F.col("amount"))).alias(f"spend_{k}"), F.count_if(F.col("_period") == k).alias(f"sales_{k}"))]
    spent = purchases.where(positive()).withColumn("_period", period).where(F.col("_period").between(0, PERIODS - 1)) \
        .groupBy("player_id").agg(*sums)
    age = F.coalesce(F.floor(F.datediff(day, F.col("registered_at").cast("date")) / horizon), F.lit(PERIODS)).alias("age")
    return players.select("player_id", age).join(spent, "player_id", "left").na.fill(0)


def _known(at: int) -> list[Column]:
    """What is known of a player before period ``at - 1``: spend and sales, lately and on average."""
    def mean(name: str, first: int, last: int) -> Column:
        return sum((F.col(f"{name}_{k}").cast("double") for k in range(at + first, at + last)), F.lit(0.0)) / (last - first)

    bought = sum((F.col(f"sales_{k}") for k in range(at, at + 6)), F.lit(0)) > 0
    return [F.lit(1.0), bought.cast("double"), mean("spend", 0, 1), mean("spend", 1, 2), mean("spend", 2, 6), mean("sales", 0, 1), mean("sales", 1, 6)]


def _least_squares(products: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of at least 0 with the smallest squared error; the best of all sets of columns is exact."""
    best, least = np.zeros(len(target)), 0.0
    scale = np.sqrt(np.maximum(np.diag(products), 1e-300))
    products, target = products / np.outer(scale, scale), target / scale
    for size in range(1, len(target) + 1):
        for used in map(list, combinations(range(len(target)), size)):
            weights = np.linalg.lstsq(products[np.ix_(used, used)], target[used], rcond=1e-10)[0]
            loss = weights @ products[np.ix_(used, used)] @ weights - 2 * weights @ target[used]
            if weights.min() >= 0 and loss < least - 1e-12 * abs(least):
                best, least = np.zeros(len(target)), loss
                best[used] = weights
    return best / scale


def learn(periods: DataFrame, at: int) -> list[float]:
    """Weights of what is known before period ``at - 1`` that estimate the spend in it.

    Errors of big spenders count less, as their spend varies more. The estimates add up to the real total.
    All sums come from one aggregate over the players who were registered by then.
    """
    known, spend = _known(at), F.col(f"spend_{at - 1}").cast("double")
    usual = periods.agg(F.avg(spend)).first()[0] or 1.0
    rows = periods.where(F.col("age") >= at).select(F.array(*known, spend).alias("x"), (1 / (usual + sum(known[2:5]) / 3)).alias("weight"))
    size = len(known)
    pairs = [(i, j) for i in range(size) for j in range(i, size + 1)]
    sums = rows.agg(*(F.sum(F.col("x")[i] * F.col("x")[j] * F.col("weight")) for i, j in pairs), *(F.sum(F.col("x")[i]) for i in range(size + 1))).first()
    if sums[0] is None:
        return [0.0] * size
    products = np.zeros((size + 1, size + 1))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    weights, totals = _least_squares(products[:size, :size], products[:size, size]), np.array(sums[len(pairs):])
    estimated = weights @ totals[:size]
    return (weights * (totals[size] / estimated if estimated else 0.0)).tolist()


def _estimate(weights: list[float], at: int) -> Column:
    return sum((column * weight for column, weight in zip(_known(at), weights)), F.lit(0.0))


def spend_forecast(players: DataFrame, purchases: DataFrame, as_of: dt.date | None = None, horizon: int = 30) -> tuple[DataFrame, DataFrame]:
    """Estimate what each player spends in the ``horizon`` days after ``as_of``, by default the day of the latest purchase.

    Returns ``player_id, last_spend, expected_spend`` for every player, and a table with one row on estimates of the latest
    period that were learned without it: ``players``, ``spend`` and ``expected_spend`` in total, ``mean_error`` (absolute, per player)
    and ``mean_error_of_last``, the error of expecting everyone's last spend again.
    """
    as_of = as_of or purchases.agg(F.max("purchased_at").cast("date")).first()[0] or dt.date.today()
    periods = stage_table(spend_by_period(players, purchases, as_of, horizon))
    forecast = periods.select("player_id", F.col("spend_0").cast("decimal(28,2)").alias("last_spend"),
                              _estimate(learn(periods, 1), 0).alias("expected_spend"))
    spend, expected = F.col("spend_0").cast("double"), _estimate(learn(periods, 2), 1)
    quality = periods.where("age >= 1").agg(
        F.count("*").alias("players"), F.sum(spend).alias("spend"), F.sum(expected).alias("expected_spend"),
        F.avg(F.abs(spend - expected)).alias("mean_error"), F.avg(F.abs(spend - F.col("spend_1"))).alias("mean_error_of_last"))
    return forecast, quality


def spend_forecast_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Expected spend of every player; the error on the latest period is written as table ``player_spend_forecast_quality``."""
    t = Tables(spark, data_dir)
    forecast, quality = spend_forecast(t.players, t.distinct("purchases"))
    write_table(quality, QUALITY_TABLE)
    return forecast
