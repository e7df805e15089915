"""Distinct buyers in any range of days, from small daily summaries that can be added up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...session import stage_table
from ...sources import Tables, write_table
from .._common import positive

SUMMARIES = "daily_buyer_summaries"
PRECISION = 14  # the estimate's standard error is below 1%
WINDOWS = (7, 30)


def daily_summaries(purchases: DataFrame) -> DataFrame:
    """Per day with positive purchases: their number, and a HyperLogLog sketch of the buyers.

    ``purchases`` holds each purchase once. A sketch has 16 kB at most, however many buyers it saw.
    """
    return purchases.where(positive()).groupBy(F.col("purchased_at").cast("date").alias("day")).agg(
        F.count("*").alias("purchases"), F.hll_sketch_agg("player_id", PRECISION).alias("buyers"))


def store_days(purchases: DataFrame, root: str | None = None) -> str:
    """Write the summaries of the days in ``purchases`` and return the table's location.

    Days already stored are replaced, all others stay as they are, in any order. Pass all purchases of
    a day together.
    """
    return write_table(daily_summaries(purchases).repartition("day"), SUMMARIES, root, partition_by=["day"], only_present_partitions=True)


def trailing_ranges(summaries: DataFrame, lengths: tuple[int, ...] = WINDOWS) -> DataFrame:
    """For each stored day, the ranges of the given lengths that end with it."""
    length = F.explode(F.array(*map(F.lit, lengths)))
    return summaries.select(F.col("day").alias("last_day"), length.alias("_days")).select(
        F.date_sub("last_day", F.col("_days") - 1).alias("first_day"), "last_day")


def buyers_in_date_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Approximate distinct buyers and exact purchases of each range, from the summaries alone.

    ``ranges`` has ``first_day`` and ``last_day``, both included; repeated ranges count once, and one
    that ends before it begins holds nothing. A player who bought on several days counts once.
    """
    wanted = ranges.select("first_day", "last_day").distinct()
    days = F.explode(F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day")))
    found = wanted.withColumn("day", days).join(summaries, "day").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"), F.sum("purchases").alias("purchases"))
    return wanted.join(found, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("approx_buyers", F.lit(0)).alias("approx_buyers"),
        F.coalesce("purchases", F.lit(0)).alias("purchases"))


def buyers_in_date_ranges_job(spark: SparkSession, data_dir: str, ranges: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Store the summaries of the folder's purchases as a table of its own, then answer from it."""
    purchases = Tables(spark, data_dir).distinct("purchases", positive())
    path = write_table(daily_summaries(purchases).repartition("day"), SUMMARIES, root, partition_by=["day"])
    summaries = spark.read.schema("purchases long, buyers binary, day date").parquet(path)
    return buyers_in_date_ranges(summaries, stage_table(trailing_ranges(summaries)) if ranges is None else ranges)
