"""Players who become regular buyers, followed while purchases arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .purchases import _run, purchase_stream

MIN_PURCHASES = 25
KEPT = "player_id long, made long, transaction_id long, batch_id long"


def _earliest(purchases: DataFrame, count: int) -> DataFrame:
    """Each player's ``count`` earliest purchases with their ``place``. Copies share time, transaction and place."""
    place = F.dense_rank().over(Window.partitionBy("player_id").orderBy("made", "transaction_id"))
    return purchases.withColumn("place", place).where(F.col("place") <= count)


def _notice(notices_dir: str, kept_dir: str, min_purchases: int):
    """Keep what may matter of a micro-batch, and report players of the batch who have enough purchases.

    A purchase later than ``min_purchases`` others of its player in the same batch can't matter, so
    the busiest player adds no more than that to the kept rows.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, folder: str) -> None:
            rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder)

        write(_earliest(batch, min_purchases).drop("place"), kept_dir)
        kept = batch.sparkSession.read.schema(KEPT).parquet(kept_dir).where(F.col("batch_id") <= batch_id)
        reached = _earliest(kept, min_purchases).groupBy("player_id").agg(
            F.max(F.when(F.col("place") == min_purchases, F.col("made"))).alias("made"), F.max("batch_id").alias("latest"))
        write(reached.where(F.col("made").isNotNull() & (F.col("latest") == batch_id)).select("player_id", "made"), notices_dir)
    return apply


def run_regular_buyers(spark: SparkSession, landing_dir: str, notices_dir: str, checkpoint_dir: str,
                       min_purchases: int = MIN_PURCHASES, files_per_batch: int | None = None, available_now: bool = True):
    """Write a notice whenever a player reaches ``min_purchases`` non-zero purchases, and again
    when a late purchase makes that moment earlier. A replayed micro-batch replaces its notices."""
    counted = purchase_stream(spark, landing_dir, files_per_batch).where(F.col("amount") != 0).select(
        "player_id", F.unix_micros(F.col("purchased_at").cast("timestamp")).alias("made"), "transaction_id")
    follow = _notice(f"{notices_dir}/reached", f"{notices_dir}/earliest", min_purchases)
    return _run(counted.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint_dir), available_now)


def read_regular_buyers(spark: SparkSession, notices_dir: str, players: DataFrame) -> DataFrame:
    """Each registered regular buyer with the payer flag and the latest notice's time."""
    notices = spark.read.schema("player_id long, made long, batch_id long").parquet(f"{notices_dir}/reached")
    latest = notices.groupBy("player_id").agg(F.max_by("made", "batch_id").alias("made"))
    return latest.join(players, "player_id").select(
        "player_id", "payer", F.timestamp_micros("made").cast("timestamp_ntz").alias("reached_at"))
