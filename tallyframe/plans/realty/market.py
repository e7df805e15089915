"""Single listings against their market: how long they stay, and what similar ones cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import add_whole_days, ratio
from ...operators import exact_percentiles, inside_bounds, row_values, with_row
from ...session import stage_table
from ...sources import Tables, read_written, write_table
from . import METRO_ID, METRO_LABEL, REGION_LABEL, TRIM_BOUNDS, exposure_band, flat_outlier_bounds, metro_or_region


def listing_survival_curve(listings: DataFrame, flats: DataFrame, as_of: str | dt.date | None = None, metro_id: str = METRO_ID,
                           labels: tuple[str, str] = (METRO_LABEL, REGION_LABEL)) -> DataFrame:
    """Kaplan-Meier share of listings still on the market after each number of days.

    Listings open on ``as_of`` (by default the latest publication date) count for the days they
    have lasted. ``labels`` name the metro and the region. Listings are counted per day before
    the running product, which goes over one row per day.
    """
    start = F.col("first_day_exposition")
    latest = row_values(listings.agg(F.max(start).alias("_latest")))["_latest"] if as_of is None else F.lit(str(as_of)).cast("date")
    known = listings.join(flats.select("flat_id", "city_id"), "flat_id") \
        .where(F.col("days_exposition").isNull() | (F.col("days_exposition") >= 0)) \
        .withColumn("_lasted", F.datediff(latest, start)).where("_lasted >= 0")
    days = F.floor("days_exposition")
    closed = F.coalesce(days <= F.col("_lasted"), F.lit(False))
    counted = known.groupBy(
        metro_or_region(metro_id, labels).alias("name_city"),
        F.when(closed, days).otherwise(F.col("_lasted")).cast("int").alias("day"),
    ).agg(F.count("*").alias("_rows"), F.count_if(closed).alias("closed"))
    by_day = Window.partitionBy("name_city").orderBy("day")
    at_risk = counted.withColumn("at_risk", F.sum("_rows").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    staying = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.where("closed > 0").select("name_city", "day", "at_risk", "closed", staying.alias("still_listed"))


def listing_price_vs_peers(listings: DataFrame, flats: DataFrame) -> DataFrame:
    """Each listing's price per square metre against the exact median of its peers: listings of
    the same town, room count and year, unknown towns and rooms being groups of their own."""
    priced = stage_table(
        listings.where("last_price > 0").join(flats.where("total_area > 0").select("flat_id", "city_id", "rooms", "total_area"), "flat_id")
        .select("flat_id", "city_id", "rooms", F.year("first_day_exposition").alias("year"),
                (F.col("last_price").cast("double") / F.col("total_area")).alias("unit_price")))
    group = ["city_id", "rooms", "year"]
    medians = exact_percentiles(priced, "unit_price", [0.5], group, "cont").select(
        *(F.col(c).alias(f"_{c}") for c in group), F.col("n").alias("peers"), F.col("value").alias("peer_median"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return priced.join(medians, same).select(
        "flat_id", *group, "unit_price", "peers", "peer_median", ratio(F.col("unit_price"), F.col("peer_median")).alias("price_ratio"))


MART_COLUMNS = ["flat_id", "first_day_exposition", "days_exposition", "last_price", "city_id", "city", "name_city", "settlement_type",
                "total_area", "rooms", "balcony", "ceiling_height", "active", "end_date", "price_per_metr", "trimmed"]


def listings_mart(listings: DataFrame, flats: DataFrame, towns: DataFrame) -> DataFrame:
    """Every listing with its flat, town, unit price, end date, duration band and outlier flag.

    No listing is dropped or multiplied. ``trimmed`` marks those whose flat lies inside the bounds that
    the reports trim to; ``name_city`` is NULL for an unknown flat only.
    """
    kept = F.coalesce(inside_bounds(TRIM_BOUNDS), F.lit(False))
    homes = with_row(flats, flat_outlier_bounds(flats)).select(*flats.columns, kept.alias("_kept"), metro_or_region().alias("name_city"))
    return listings.join(homes, "flat_id", "left").join(towns, "city_id", "left").withColumns({
        "active": exposure_band(F.col("days_exposition")),
        "end_date": add_whole_days(F.col("first_day_exposition"), F.col("days_exposition")),
        "price_per_metr": F.try_divide(F.col("last_price").cast("double"), F.col("total_area")),
        "trimmed": F.coalesce("_kept", F.lit(False))}).select(*MART_COLUMNS)


def listings_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide listings table, written anew by each run."""
    t = Tables(spark, data_dir)
    return read_written(spark, write_table(listings_mart(t.distinct("listings"), t.flats, t.towns), "listings_mart"), MART_COLUMNS)


def listing_survival_curve_job(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return listing_survival_curve(t.distinct("listings"), t.flats, as_of)


def listing_price_vs_peers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listing_price_vs_peers(t.distinct("listings"), t.flats)
