"""Loading raw files into clean tables, and merging new batches into kept tables.

Clean loads read with a declared schema, drop exact repeats, and split rows into the
clean table and a quarantine table that says why each row was refused. Reruns replace
both tables. Merges (per-player totals, current enrolment state) keep versioned tables
(see ``sources.versioned``) so a repeated batch or a crashed run changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...sources import Tables, read_written, write_table
from ...sources.schemas import SCHEMAS
from ...session import ensure_checkpoint_dir, output_root, stage_table, stage_with_dates
from ...sources.versioned import committed_versions, new_run_id, read_current, write_next
from ...sources.sinks import read_dates, table_location
from ..education import enrolments_current

PURCHASE_COLUMNS = [f.name for f in SCHEMAS["purchases"].fields]
LISTING_COLUMNS = [f.name for f in SCHEMAS["listings"].fields]


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Comma-separated names of every failed check, NULL when all pass."""
    failed = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for bad, name in checks]))
    return F.when(F.size(failed) > 0, F.concat_ws(",", failed))


def split_purchases(purchases: DataFrame, players: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) of distinct purchases.

    A row is refused when its player is unknown, its item code is NULL or unknown, or its
    amount is NULL. Zero and negative amounts are valid. Player ids and item codes must be
    unique in their tables, which lets Spark split the rows of a frequent player in the join.
    """
    known_players = players.select("player_id").withColumn("_player_ok", F.lit(True))
    known_items = items.select("item_code").withColumn("_item_ok", F.lit(True))
    checked = purchases.dropDuplicates(["transaction_id"]) \
        .join(known_players, "player_id", "left").join(known_items, "item_code", "left")
    reason = _reasons((F.col("_player_ok").isNull(), "unknown_player"),
                      (F.col("item_code").isNull(), "missing_item"),
                      (F.col("item_code").isNotNull() & F.col("_item_ok").isNull(), "unknown_item"),
                      (F.col("amount").isNull(), "missing_amount"))
    tagged = stage_table(checked.withColumn("reason", reason).select(*PURCHASE_COLUMNS, "reason"))  # read twice
    clean = tagged.where(F.col("reason").isNull()).select(*PURCHASE_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*PURCHASE_COLUMNS, "reason")
    return clean, quarantine


def split_listings(listings: DataFrame, flats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) of distinct listings.

    A row is refused when its flat is unknown, its duration is negative, or its price is
    NULL or not above 0. Still-listed rows (NULL duration) are valid.
    """
    known = flats.select("flat_id").distinct().withColumn("_flat_ok", F.lit(True))
    checked = listings.dropDuplicates(["flat_id"]).join(known, "flat_id", "left")
    reason = _reasons((F.col("_flat_ok").isNull(), "unknown_flat"),
                      (F.col("days_exposition") < 0, "negative_duration"),
                      (F.col("last_price").isNull(), "missing_price"),
                      (F.col("last_price") <= 0, "non_positive_price"))
    tagged = stage_table(checked.select(*LISTING_COLUMNS, reason.alias("reason")))  # read twice
    return (tagged.where(F.col("reason").isNull()).select(*LISTING_COLUMNS),
            tagged.where(F.col("reason").isNotNull()).select(*LISTING_COLUMNS, "reason"))


def purchases_clean_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases written partitioned by purchase date, refused rows to quarantine."""
    t = Tables(spark, data_dir)
    clean, quarantine = split_purchases(t.purchases, t.players, t.game_items)
    write_table(quarantine, "purchases_quarantine")
    dated = clean.withColumn("purchase_date", F.col("purchased_at").cast("date")).hint("rebalance", "purchase_date")
    path = write_table(dated, "purchases_clean",
                       partition_by=["purchase_date"])
    return read_written(spark, path, PURCHASE_COLUMNS)


def listings_clean_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings written as a table, refused rows to quarantine."""
    t = Tables(spark, data_dir)
    clean, quarantine = split_listings(t.listings, t.flats)
    write_table(quarantine, "listings_quarantine")
    path = write_table(clean, "listings_clean")
    return read_written(spark, path, LISTING_COLUMNS)


# --- per-player totals kept current by merging batches -----------------------------------

TOTALS = "player_totals"
SEEN = "player_totals_transactions"


def _seen_transactions(spark: SparkSession, root: str | None, dates: list[str]) -> DataFrame | None:
    """Merged transaction ids of some purchase dates, from one table laid out by purchase date and
    run. Rows of a run that died before committing its totals are ignored."""
    seen = read_dates(spark, table_location(spark, SEEN, root), "transaction_id long, purchase_date date, run string", "purchase_date", dates)
    if seen is None:
        return None
    runs = [f"run-{run}" for _, run, _ in committed_versions(spark, table_location(spark, TOTALS, root))]
    return seen.where(F.col("run").isin(runs)).select("transaction_id")


def merge_purchase_batch(batch: DataFrame, root: str | None = None) -> bool:
    """Merge one batch of purchases into the per-player totals table.

    Transactions already merged (in this batch or earlier ones) count once: the batch is
    deduplicated and anti-joined with the merged transaction ids of the batch's purchase
    dates, if there are any. Only new transactions reach the totals, so a repeated batch
    writes nothing. Returns whether anything changed.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    rows, dates = stage_with_dates(
        batch.select("transaction_id", "player_id", "amount", "purchased_at").dropDuplicates(["transaction_id"])
        .withColumn("purchase_date", F.col("purchased_at").cast("date")), "purchase_date")
    seen = _seen_transactions(spark, root, dates)
    if seen is not None:
        rows = rows.join(seen, "transaction_id", "left_anti").checkpoint(eager=True)  # both writes below reuse the new rows
    if rows.isEmpty():
        return False
    delta = rows.groupBy("player_id").agg(F.count("*").alias("purchases"), F.sum("amount").alias("net_amount"),
                                          F.max("purchased_at").alias("last_purchase_at"))
    current = read_current(spark, TOTALS, root)
    if current is None:
        merged = delta
    else:
        c, d = current.alias("c"), delta.alias("d")
        merged = c.join(d, "player_id", "full_outer").select(
            "player_id",
            (F.coalesce(F.col("c.purchases"), F.lit(0)) + F.coalesce(F.col("d.purchases"), F.lit(0))).alias("purchases"),
            F.when(F.col("c.net_amount").isNull(), F.col("d.net_amount"))
            .when(F.col("d.net_amount").isNull(), F.col("c.net_amount"))
            .otherwise(F.col("c.net_amount") + F.col("d.net_amount")).cast("decimal(28,2)").alias("net_amount"),
            F.greatest(F.col("c.last_purchase_at"), F.col("d.last_purchase_at")).alias("last_purchase_at"))
    # The merged ids are written first under the same run id; the totals version, written
    # last, is what commits the batch.
    run = new_run_id()
    rows.select("transaction_id", "purchase_date", F.lit(f"run-{run}").alias("run")).hint("rebalance", "purchase_date") \
        .write.mode("append").partitionBy("purchase_date", "run").parquet(table_location(spark, SEEN, root))
    write_next(merged.select("player_id", "purchases", F.col("net_amount").cast("decimal(28,2)").alias("net_amount"),
                             "last_purchase_at"), TOTALS, root, run=run)
    return True


def player_totals_upsert_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Deliver purchases month by month into the per-player totals table, then read it."""
    root = root or _folder_root(spark, data_dir)
    purchases = Tables(spark, data_dir).purchases
    months = [r[0] for r in purchases.select(F.trunc(F.col("purchased_at").cast("date"), "month").alias("m"))
              .distinct().orderBy("m").collect()]  # one entry per calendar month
    for month in months:
        start = F.lit(month)
        batch = purchases.where((F.col("purchased_at") >= start.cast("timestamp_ntz"))
                                & (F.col("purchased_at") < F.add_months(start, 1).cast("timestamp_ntz")))
        merge_purchase_batch(batch, root)
    return read_current(spark, TOTALS, root).select("player_id", "purchases", "net_amount", "last_purchase_at")


# --- current enrolment state merged by (student, course) ----------------------------------

ENROLMENT_TIMES = "enrolment_times"
CURRENT_COLUMNS = ["student_id", "course_id", "active", "created_at", "first_created_at", "enrolments"]


def merge_enrolments_current(enrolments: DataFrame, root: str | None = None) -> bool:
    """Merge ``enrolments`` into the kept enrolment times, from which the current state follows.

    One row is kept per student, course and time, with the lowest active flag seen, so batches
    give the same state in any order, late ties and old rows included. Nothing is written when
    no row would change, so a rerun leaves the table as it is.
    """
    spark = enrolments.sparkSession
    key = ["student_id", "course_id", "created_at"]
    incoming = stage_table(enrolments.groupBy(*key).agg(F.min("active").alias("active")))
    kept = read_current(spark, ENROLMENT_TIMES, root)
    if kept is not None:
        known = kept.withColumnRenamed("active", "_known")
        if incoming.join(known, key, "left").where("_known is null or active < _known").isEmpty():
            return False
        incoming = kept.unionByName(incoming).groupBy(*key).agg(F.min("active").alias("active"))
    write_next(incoming, ENROLMENT_TIMES, root)
    return True


def read_enrolments_current(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The current state per student and course of everything merged so far."""
    return enrolments_current(read_current(spark, ENROLMENT_TIMES, root)).select(*CURRENT_COLUMNS)


def enrolments_current_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the folder's enrolments into its table and read the current state back."""
    root = root or _folder_root(spark, data_dir)
    merge_enrolments_current(Tables(spark, data_dir).enrolments, root)
    return read_enrolments_current(spark, root)


def _folder_root(spark: SparkSession, data_dir: str | None) -> str:
    """Where tables merged from ``data_dir`` are kept, apart from those of other folders."""
    name = hashlib.sha256((data_dir or "").rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/merged-{name}"
