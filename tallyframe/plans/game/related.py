"""Items that are close to each other in the network of common buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...operators.walks import walk_shares
from ...session import stage_table
from ...sources import Tables
from .sales import items_bought_together


def related_items(purchases: DataFrame, items: DataFrame, follow: float = 0.85) -> DataFrame:
    """For each item, all others that common buyers lead to, closest first.

    ``score`` is the share of time that a walk over common buyers, which keeps returning to ``from_item``,
    spends at ``item_code``. Popular items score high from everywhere, so ``closeness`` divides the score by its
    mean over all starting items, and ``pos`` orders by that. It is rounded to 12 digits, so that items with the same
    links tie. An item without common buyers has no rows.
    """
    both = stage_table(items_bought_together(purchases, items).select("item_a", "item_b", "buyers_both"))
    links = both.union(both.select("item_b", "item_a", "buyers_both")).toDF("from_node", "to_node", "weight")
    scores = stage_table(walk_shares(links, follow).where("from_node != to_node").toDF("from_item", "item_code", "score"))
    starts = links.agg(F.count_distinct("from_node")).scalar()
    usual = scores.groupBy("item_code").agg((F.sum("score") / (starts - 1)).alias("usual"))
    order = Window.partitionBy("from_item").orderBy(F.desc("closeness"), "item_code")
    closeness = F.round(F.col("score") / F.col("usual"), 12).alias("closeness")
    return scores.join(usual, "item_code").select("from_item", "item_code", "score", closeness).withColumn("pos", F.row_number().over(order))


def related_items_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    t = Tables(spark, data_dir)
    return related_items(t.purchases, t.game_items)
