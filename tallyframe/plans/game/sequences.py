"""Orders in which many players buy items one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators import as_of_join
from ...session import stage_table
from ...sources import Tables
from .._common import positive

RANGE_ROWS = 250_000  # rows whose next purchase one task looks up, about


def purchase_sequences(purchases: DataFrame, items: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Every sequence of two or more items that at least ``min_share`` of the buyers made.

    A player made a sequence if they bought its items in that order, each later than the one
    before, with anything in between. ``follow_share`` is the share of those who made all but the
    last step. Purchases without a player or a time are left out.

    Sequences grow by one item at a time. For each player and sequence, only the earliest moment at which
    it was complete is kept. An item can follow if the player's last purchase of it is later, which
    is enough to count; the next purchase is looked up for sequences that are frequent, in
    order of time. So no player's purchases are ever gathered in one place. Only items are tried that
    are frequent after the sequence without its first item.
    """
    sold = purchases.where(positive()).dropna(subset=["player_id", "purchased_at"]).select(
        "player_id", "item_code", F.unix_micros(F.col("purchased_at").cast("timestamp")).alias("at"))
    spans = stage_table(sold.join(items.select("item_code"), "item_code").groupBy("player_id", "item_code").agg(
        F.min("at").alias("first"), F.max("at").alias("last")))
    buyers = spans.agg(F.count_distinct("player_id")).first()[0]
    share = F.col("players") / F.lit(buyers)

    level = stage_table(spans.groupBy("item_code").agg(F.count("*").alias("players")).where(share >= min_share).select(
        F.col("item_code").alias("sequence"), F.array("item_code").alias("items"), "players"))
    single = level.select(F.col("sequence").alias("item_code"))
    spans = stage_table(spans.join(single, "item_code"))
    # Going back in time, the next purchase is the latest one before.
    steps = stage_table(sold.join(single, "item_code").distinct().select("player_id", "item_code", (-F.col("at")).alias("back"), "at"))
    made = spans.select("player_id", F.col("item_code").alias("sequence"), F.col("first").alias("done"))

    found = []
    while True:
        size = len(found) + 1
        after = level.groupBy(F.slice("items", 1, size - 1).alias("_shared")).agg(F.collect_set(F.element_at("items", -1)).alias("_next"))
        tried = level.withColumn("_shared", F.slice("items", 2, size - 1)).join(after, "_shared").select("sequence", "_next")
        longer = made.join(tried, "sequence").join(spans.select("player_id", "item_code", "last"), "player_id").where(
            (F.col("last") > F.col("done")) & F.array_contains("_next", F.col("item_code")))
        grown = longer.groupBy("sequence", "item_code").agg(F.count("*").alias("players")).where(share >= min_share)
        level = stage_table(grown.join(level.select("sequence", "items", F.col("players").alias("_before")), "sequence").select(
            F.monotonically_increasing_id().alias("sequence"), F.col("sequence").alias("_start"), "item_code",
            F.concat("items", F.array("item_code")).alias("items"), "players", share.alias("share"),
            (F.col("players") / F.col("_before")).alias("follow_share")))
        found.append(level.select("items", "players", "share", "follow_share"))
        if level.isEmpty():
            return reduce(DataFrame.union, found)
        names = level.select(F.col("_start").alias("sequence"), "item_code", F.col("sequence").alias("_longer"))
        asked = longer.join(names, ["sequence", "item_code"]).select(
            "player_id", "item_code", F.col("_longer").alias("sequence"), (-F.col("done")).alias("back"))
        made = as_of_join(asked, steps, ["player_id", "item_code"], "back", "back", ["at"], before=True, target_rows=RANGE_ROWS)
        made = stage_table(made.select("player_id", "sequence", F.col("at").alias("done")))


def purchase_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchase_sequences(t.purchases, t.game_items)
