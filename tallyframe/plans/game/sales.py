"""Sales reports: the wide purchases table, revenue with its subtotals, restated days and
items bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import month_start, ratio
from ...operators import enrich, row_values
from ...sources import Tables, read_written, write_table
from .._common import positive, race_names

MART_COLUMNS = ["transaction_id", "player_id", "item_code", "amount", "purchased_at", "received_at", "payer",
                "registered_at", "race", "item_name", "known_player", "known_item"]


def purchases_mart(purchases: DataFrame, players: DataFrame, races: DataFrame, items: DataFrame) -> DataFrame:
    """Every purchase with its player's payer flag, race and registration and its item's name.

    No purchase is dropped or multiplied; what is unknown is NULL, and ``known_player`` and
    ``known_item`` tell an unknown key from a missing value.
    """
    people = race_names(players, races).select("player_id", "payer", "registered_at", "race", F.lit(True).alias("_player"))
    named = items.select("item_code", "item_name", F.lit(True).alias("_item"))
    return enrich(purchases, [(people, "player_id"), (named, "item_code")]).select(
        *MART_COLUMNS[:-2], F.col("_player").isNotNull().alias("known_player"), F.col("_item").isNotNull().alias("known_item"))


def revenue_cube(purchases: DataFrame, players: DataFrame, races: DataFrame) -> DataFrame:
    """Sales, distinct buyers and revenue by month, race and payer flag, with every subtotal.

    ``all_months``, ``all_races`` and ``all_payers`` mark the dimensions that a row pools; a
    NULL without its mark is an unknown value. Purchases are reduced to one row per player and
    month before they are counted for the eight groupings.
    """
    monthly = purchases.where(positive()).groupBy("player_id", month_start(F.col("purchased_at")).alias("month")).agg(
        F.count("*").alias("_sales"), F.sum("amount").alias("_revenue"))
    people = race_names(players, races).select("player_id", "race", "payer")
    return monthly.join(people, "player_id", "left").cube("month", "race", "payer").agg(
        (F.grouping("month") == 1).alias("all_months"), (F.grouping("race") == 1).alias("all_races"),
        (F.grouping("payer") == 1).alias("all_payers"), F.sum("_sales").alias("sales"),
        F.count_distinct("player_id").alias("buyers"), F.sum("_revenue").cast("decimal(28,2)").alias("revenue"),
    ).where("sales > 0")  # the grand total of an empty table


def revenue_restatements(purchases: DataFrame) -> DataFrame:
    """Per purchase date and arrival date: what arrived, and what was known by then.

    The running totals go over one row per pair of dates, so they stay small.
    """
    added = purchases.groupBy(F.col("purchased_at").cast("date").alias("day"), F.col("received_at").cast("date").alias("known_on")).agg(
        F.count("*").alias("purchases_added"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("net_added"))
    day = Window.partitionBy("day")
    so_far = day.orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    known = F.sum("purchases_added").over(so_far)
    return added.select("*", known.alias("purchases_known"), F.sum("net_added").over(so_far).cast("decimal(28,2)").alias("net_known"),
                        ratio(known, F.sum("purchases_added").over(day)).alias("known_share"))


def items_bought_together(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per pair of items that some player bought both of: buyers, support and lift.

    A player's purchases are first reduced to a basket of different items, no longer than the
    catalogue, and players with equal baskets to one row with their number, so that pairs are
    formed once per different basket.
    """
    bought = purchases.where(positive()).select("player_id", "item_code").distinct().join(items.select("item_code"), "item_code")
    baskets = bought.groupBy("player_id").agg(F.sort_array(F.collect_set("item_code")).alias("basket")) \
        .groupBy("basket").agg(F.count("*").alias("_players"))
    both = baskets.select("_players", "basket", F.posexplode("basket").alias("_at", "item_a")).select(
        "_players", "item_a", F.explode(F.slice("basket", F.col("_at") + 2, F.size("basket"))).alias("item_b"),
    ).groupBy("item_a", "item_b").agg(F.sum("_players").alias("buyers_both"))
    single = bought.groupBy("item_code").agg(F.count("*").alias("_buyers"))
    buyers = row_values(bought.agg(F.count_distinct("player_id").alias("_all")))["_all"]
    return both.join(single.toDF("item_a", "buyers_a"), "item_a").join(single.toDF("item_b", "buyers_b"), "item_b").select(
        "item_a", "item_b", "buyers_a", "buyers_b", "buyers_both", ratio(F.col("buyers_both"), buyers).alias("support"),
        (F.col("buyers_both").cast("double") * buyers / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))


def purchases_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide purchases table, written anew by each run."""
    t = Tables(spark, data_dir)
    path = write_table(purchases_mart(t.distinct("purchases"), t.players, t.races, t.game_items), "purchases_mart")
    return read_written(spark, path, MART_COLUMNS)


def revenue_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return revenue_cube(t.distinct("purchases", positive()), t.players, t.races)


def revenue_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_restatements(Tables(spark, data_dir).distinct("purchases"))


def items_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return items_bought_together(t.purchases, t.game_items)
