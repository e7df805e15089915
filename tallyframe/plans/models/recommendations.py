"""Items that each buyer would like, learned from what all buyers bought."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...operators import global_prefix
from ...session import ensure_checkpoint_dir, stage_table
from ...sources import Tables
from .._common import positive

RANK = 32
BLOCK_ITEMS = 4096  # items whose factors go to every task at once
SCORED_BUYERS = 2048
FITTED_BLOCKS = 3  # in each iteration, a buyer's factors go to every block that has an item of theirs


def _numbered(keys: DataFrame, key: str, number: str) -> DataFrame:
    """Dense numbers from 0 for unique keys, which may be wider than the model's."""
    return stage_table(global_prefix(keys, [key], out=number)[0].select(key, F.col(number).cast("int").alias(number)))


def _best(buyers: DataFrame, items: list[tuple[int, int, list[float]]], count: int) -> DataFrame:
    """The ``count`` best items of one block for each buyer, without those already bought."""
    codes, numbers = (np.array([x[k] for x in items], np.int64) for k in (0, 1))
    factors = np.array([x[2] for x in items], np.float64)
    place = np.full(int(numbers.max()) + 1, -1)
    place[numbers] = np.arange(len(numbers))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), SCORED_BUYERS):
                part = batch.slice(at, SCORED_BUYERS)
                mine = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
                scores = mine.astype(np.float64) @ factors.T
                owner = np.repeat(np.arange(len(part)), np.diff(part.column(2).offsets))
                had = part.column(2).flatten().to_numpy(zero_copy_only=False)
                inside = had < len(place)
                owner, had = owner[inside], place[had[inside]]
                scores[owner[had >= 0], had[had >= 0]] = -np.inf
                order = np.lexsort((np.broadcast_to(codes, scores.shape), -scores), axis=1)[:, :count]
                i, k = np.nonzero(np.isfinite(np.take_along_axis(scores, order, axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(i)), pa.array(codes[order[i, k]]), pa.array(scores[i, order[i, k]])],
                    ["player_id", "item_code", "score"])

    return buyers.select("player_id", "factors", "had").mapInArrow(run, "player_id long, item_code long, score double")


def item_recommendations(purchases: DataFrame, players: DataFrame, items: DataFrame, count: int = 10,
                         rank: int = RANK, seed: int = 7, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``count`` items that each registered buyer is likeliest to want and hasn't bought.

    Purchases are reduced to one row per player and item, however often it was bought, and
    factorised by alternating least squares for implicit feedback. Buyers are then scored block by
    block against the items' factors, and only the best of a block leave a task; there is no table of
    all buyers and items. ``purchases`` holds each purchase once.
    """
    bought = stage_table(
        purchases.where(positive()).groupBy("player_id", "item_code").agg(F.count("*").alias("times"))
        .join(items.select("item_code"), "item_code").join(players.select("player_id"), "player_id"))
    if bought.isEmpty():
        return bought.select("player_id", F.lit(1).alias("pos"), "item_code", F.lit(0.0).alias("score"))
    buyer_numbers = _numbered(bought.select("player_id").distinct(), "player_id", "buyer")
    item_numbers = _numbered(bought.select("item_code").distinct(), "item_code", "item")
    ratings = stage_table(bought.join(buyer_numbers, "player_id").join(item_numbers, "item_code").select(
        "player_id", "buyer", "item", (1 + F.log("times")).cast("float").alias("weight")))
    ensure_checkpoint_dir(purchases.sparkSession)
    model = ALS(rank=rank, maxIter=12, regParam=0.02, alpha=20.0, implicitPrefs=True, seed=seed, userCol="buyer",
                itemCol="item", ratingCol="weight", numItemBlocks=FITTED_BLOCKS).fit(ratings)
    had = ratings.groupBy("player_id", "buyer").agg(F.collect_list("item").alias("had"))  # no longer than the catalogue
    buyers = stage_table(had.join(model.userFactors.withColumnsRenamed({"id": "buyer", "features": "factors"}), "buyer"))
    factors = stage_table(item_numbers.join(model.itemFactors.withColumnRenamed("id", "item"), "item").select("item_code", "item", "features"))
    blocks = range(0, item_numbers.count(), block_items)
    found = [_best(buyers, [tuple(x) for x in factors.where(F.col("item").between(at, at + block_items - 1)).collect()], count)
             for at in blocks]
    place = F.row_number().over(Window.partitionBy("player_id").orderBy(F.desc("score"), "item_code"))
    return reduce(DataFrame.union, found).withColumn("pos", place).where(F.col("pos") <= count).select(
        "player_id", "pos", "item_code", "score")


def item_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return item_recommendations(t.distinct("purchases", positive()), t.players, t.game_items)
