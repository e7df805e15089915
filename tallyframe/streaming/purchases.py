"""Purchases read as a stream, in any order of arrival.

Copies of a transaction are identical rows, arrival time included. Each micro-batch drops copies
among its own rows and those that the table already has for the batch's arrival dates, so no
row is lost, however late its file lands, and none is kept twice.

Every query keeps its progress in a checkpoint folder; restarting with the same folder
resumes after the last committed micro-batch, and the sinks below are idempotent per
micro-batch, so a stop at any point neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage_with_dates
from ..sources.schemas import SCHEMAS
from ..sources.sinks import read_dates

COLUMNS = [f.name for f in SCHEMAS["purchases"].fields]
KNOWN = "transaction_id long, arrival_date date, batch_id long"
LATE_SECONDS = 86_400


def purchase_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Purchase files under ``landing_dir`` as a stream with a declared schema, copies included."""
    reader = spark.readStream.schema(SCHEMAS["purchases"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _append_new(table_dir: str, columns: list[str]):
    """Write a micro-batch's new transactions under their arrival dates and the batch's number.
    A replay of the batch replaces its own files."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows, dates = stage_with_dates(
            batch.dropDuplicates(["transaction_id"]).withColumn("arrival_date", F.col("received_at").cast("date")), "arrival_date")
        known = read_dates(batch.sparkSession, table_dir, KNOWN, "arrival_date", dates)
        if known is not None:
            rows = rows.join(known.where(F.col("batch_id") != batch_id).select("transaction_id"), "transaction_id", "left_anti")
        # The table may be read meanwhile, as only the batch's own partitions are replaced.
        rows.select(*columns, "arrival_date", F.lit(batch_id).alias("batch_id")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date", "batch_id").parquet(table_dir)
    return apply


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """A table that a stream appends to, without the columns that lay out its files."""
    return spark.read.parquet(table_dir).drop("arrival_date", "batch_id")


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def run_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
               files_per_batch: int | None = None, available_now: bool = True):
    """Append each distinct transaction once to a Parquet table; see ``read_appended``."""
    stream = purchase_stream(spark, landing_dir, files_per_batch)
    writer = stream.writeStream.foreachBatch(_append_new(table_dir, COLUMNS)).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def late_alerts(stream: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    exact_delay = F.timestamp_diff("MICROSECOND", F.col("purchased_at"), F.col("received_at"))
    return stream.where(exact_delay > late_seconds * 1_000_000).select(
        "transaction_id", "player_id", "purchased_at", "received_at",
        F.timestamp_diff("SECOND", F.col("purchased_at"), F.col("received_at")).alias("delay_seconds"))


def run_late_alerts(spark: SparkSession, landing_dir: str, alerts_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Append purchases that arrived over a day after they were made to their own table."""
    alerts = late_alerts(purchase_stream(spark, landing_dir, files_per_batch))
    writer = alerts.writeStream.foreachBatch(_append_new(alerts_dir, alerts.columns)).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def hourly_revenue_from_store(store: DataFrame) -> DataFrame:
    """Per purchase hour: distinct transactions, net amount and distinct positive buyers."""
    rows = store.dropDuplicates(["transaction_id"])
    return rows.groupBy("hour").agg(
        F.count("*").alias("purchases"), F.sum("amount").cast("decimal(28,2)").alias("net_amount"),
        F.count_distinct(F.when(F.col("amount") > 0, F.col("player_id"))).alias("buyers"))


def _hourly_batch(store_dir: str, result_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, days = stage_with_dates(
            batch.select("transaction_id", "player_id", "amount", F.date_trunc("hour", F.col("purchased_at")).cast("timestamp_ntz").alias("hour"))
            .withColumn("day", F.col("hour").cast("date")).withColumn("batch_id", F.lit(batch_id)), "day")
        # 1. Keep the batch's rows under their day and batch id; a replay of this batch id
        #    rewrites only its own partitions. A crowded day is split over several files.
        rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day", "batch_id").parquet(store_dir)
        # 2. Recompute the hours of the days this batch touched from all rows kept for them,
        #    and replace only those days.
        store = read_dates(spark, store_dir, rows.schema, "day", days)
        if store is not None:
            hourly_revenue_from_store(store).withColumn("day", F.col("hour").cast("date")) \
                .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("day").parquet(result_dir)
    return apply


def run_hourly_revenue(spark: SparkSession, landing_dir: str, store_dir: str, result_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Revenue per event-time hour, rewritten for every hour a micro-batch touches, late
    purchases included. The final table equals the batch query over all purchases."""
    stream = purchase_stream(spark, landing_dir, files_per_batch)
    writer = stream.writeStream.foreachBatch(_hourly_batch(store_dir, result_dir)) \
        .option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def read_hourly_revenue(spark: SparkSession, result_dir: str) -> DataFrame:
    return spark.read.parquet(result_dir).select("hour", "purchases", "net_amount", "buyers")
