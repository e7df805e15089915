"""Property listings: prices, time on market, seasonality and towns.

Listing reports trim flats to the inside of discrete percentile bounds computed over all
flats. The bounds are one row, so trimming is a broadcast filter; every percentile is
computed exactly and in parallel (see ``operators.percentiles``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import add_whole_days, label_ranges, percent, ratio, round_half_up
from ...operators import (Bound, conditional_share, exact_percentiles, numeric_profile, open_close_by_month, percentile_bounds,
                          quantile_tiers, trim_outliers)
from ...sources import Tables

METRO_ID = "6X8I"
METRO_LABEL = "Санкт-Петербург"  # Saint Petersburg
REGION_LABEL = "ЛенОбл"  # the surrounding region
PERIOD = (2015, 2018)

# Time-on-market bands, in days (inclusive ranges; the last is an open tail above 180).
EXPOSURE_BANDS = [
    (1, 30, "До месяца"),           # up to a month
    (31, 90, "До трёх месяцев"),    # up to three months
    (91, 180, "Менее полугода"),    # under half a year
    (180, None, "Более полугода"),  # longer than half a year
]
STILL_LISTED = "Ещё актуально"  # still listed

TRIM_BOUNDS = [
    Bound("total_area_limit", "total_area", 0.99, True, "double"),
    Bound("rooms_limit", "rooms", 0.99, True, "int"),
    Bound("balcony_limit", "balcony", 0.99, True, "int"),
    Bound("ceiling_height_limit_h", "ceiling_height", 0.99, True, "double"),
    Bound("ceiling_height_limit_l", "ceiling_height", 0.01, False, "double"),
]

# Plausible ranges used by the data-quality profile (inclusive).
PLAUSIBLE = {"total_area": (10.0, 500.0), "rooms": (0.0, 12.0), "balcony": (0.0, 6.0),
             "ceiling_height": (2.0, 6.0)}


def unit_price() -> Column:
    """Price per square metre; NULL when price or area is NULL or the area is 0."""
    return F.when(F.col("total_area") != 0, F.col("last_price").cast("double") / F.col("total_area"))


def exposure_band(days: Column, bands: list[tuple[int, int | None, str]] = EXPOSURE_BANDS,
                  still_listed: str = STILL_LISTED) -> Column:
    return label_ranges(days, bands, still_listed)


def metro_or_region(metro_id: str = METRO_ID, labels: tuple[str, str] = (METRO_LABEL, REGION_LABEL)) -> Column:
    return F.when(F.col("city_id") == metro_id, labels[0]).otherwise(labels[1])


# Price per square metre bands: upper bounds (exclusive) and labels; the last band is open.
PRICE_BANDS = [(50_000, "under 50k"), (75_000, "50k to 75k"), (100_000, "75k to 100k"),
               (150_000, "100k to 150k"), (None, "150k and more")]


def price_band(ppm: Column, bands: list[tuple[float | None, str]] = PRICE_BANDS) -> Column:
    """Label of the half-open band holding ``ppm``; NULL for a NULL price."""
    expr = None
    for upper, label in bands:
        cond = ppm.isNotNull() if upper is None else ppm < upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def in_period(years: tuple[int, int] = PERIOD) -> Column:
    """First published in the given years inclusive, as a plain range the scan can push down."""
    d = F.col("first_day_exposition")
    return (d >= F.lit(dt.date(years[0], 1, 1))) & (d < F.lit(dt.date(years[1] + 1, 1, 1)))


def _extremes_mean_median(df: DataFrame, value: str, names: tuple[str, str, str]) -> DataFrame:
    """Minimum, maximum, mean (2 places) and interpolated median of ``value``."""
    profile = numeric_profile(df, value, percentiles=[0.5], names=["mediana"])
    return profile.select(F.col("min").alias(names[0]), F.col("max").alias(names[1]),
                          round_half_up(F.col("mean"), 2).alias(names[2]), "mediana")


# --- bounds and trimming ---------------------------------------------------------------

def flat_outlier_bounds(flats: DataFrame) -> DataFrame:
    """Discrete 99th percentiles of area, rooms, balconies and ceiling, and the 1st of ceiling."""
    return percentile_bounds(flats, TRIM_BOUNDS)


def flats_trimmed(flats: DataFrame) -> DataFrame:
    """Flats strictly inside every outlier bound (a NULL measure drops the flat)."""
    return trim_outliers(flats, flat_outlier_bounds(flats), TRIM_BOUNDS)


# --- the listings report ---------------------------------------------------------------

def date_range(listings: DataFrame) -> DataFrame:
    return listings.agg(F.min("first_day_exposition").alias("min_date"), F.max("first_day_exposition").alias("max_date"))


def settlement_types(flats: DataFrame) -> DataFrame:
    return flats.groupBy(F.col("settlement_type").alias("type")).agg(
        F.count_distinct("city_id").alias("count_type"), F.count("*").alias("count_ann"))


def exposure_profile(listings: DataFrame) -> DataFrame:
    return _extremes_mean_median(listings, "days_exposition", ("min_days", "max_days", "avg_days"))


def closed_share(listings: DataFrame) -> DataFrame:
    return listings.agg(percent(F.count("days_exposition"), F.count("*")).alias("closed_pct"))


def metro_share(flats: DataFrame, metro_id: str = METRO_ID) -> DataFrame:
    return conditional_share(flats, F.col("city_id") == metro_id, as_percent=True, names=("_metro", "_flats", "metro_pct")) \
        .select("metro_pct")


def unit_price_profile(flats: DataFrame, listings: DataFrame) -> DataFrame:
    priced = flats.select("flat_id", "total_area").join(listings.select("flat_id", "last_price"), "flat_id", "left") \
        .select(unit_price().alias("_ppm"))
    return _extremes_mean_median(priced, "_ppm", ("min_price", "max_price", "avg_price"))


def area_profile(flats: DataFrame) -> DataFrame:
    profile = numeric_profile(flats, "total_area", percentiles=[0.5, 0.99], names=["mediana", "_p99"])
    return profile.select(F.col("min").alias("min_area"), F.col("max").alias("max_area"),
                          round_half_up(F.col("mean"), 2).alias("avg_area"), "mediana",
                          round_half_up(F.col("_p99"), 1).alias("perc_99"))


def _trimmed_listings(flats: DataFrame, listings: DataFrame, years: tuple[int, int]) -> DataFrame:
    return flats_trimmed(flats).join(listings.where(in_period(years)), "flat_id")


def exposure_segments(flats: DataFrame, listings: DataFrame, metro_id: str = METRO_ID,
                      years: tuple[int, int] = PERIOD, labels: tuple[str, str] = (METRO_LABEL, REGION_LABEL),
                      bands: list[tuple[int, int | None, str]] = EXPOSURE_BANDS, still_listed: str = STILL_LISTED) -> DataFrame:
    """Trimmed in-period listings per metro/region and time-on-market band, by descending label.

    Listings are banded before the join, so durations outside every band drop out rather
    than passing as still listed.
    """
    banded = listings.where(in_period(years)).withColumn("active", exposure_band(F.col("days_exposition"), bands, still_listed)) \
        .where(F.col("active").isNotNull())
    rows = flats_trimmed(flats).join(banded, "flat_id").withColumn("name_city", metro_or_region(metro_id, labels))
    out = rows.groupBy("name_city", "active").agg(
        F.count("*").alias("count_ads"), F.avg("total_area").alias("avg_area"),
        F.avg(F.coalesce(unit_price(), F.lit(0.0))).alias("avg_price"),
        F.avg("rooms").alias("avg_rooms"), F.avg("balcony").alias("avg_balcony"))
    return out.orderBy(F.desc("name_city"))


def seasonality(flats: DataFrame, listings: DataFrame, years: tuple[int, int] = PERIOD) -> DataFrame:
    """Per month of the year: trimmed in-period listings opened and closed, their ratio,
    and the mean unit price and area of those opened.

    Rows are aggregated once by (open month, close month); both monthly views roll up
    from that table of at most 13 x 12 rows.
    """
    rows = _trimmed_listings(flats, listings, years)
    out = open_close_by_month(rows, "first_day_exposition", "days_exposition",
                              {"avg_price": unit_price(), "avg_area": F.col("total_area")})
    out = out.withColumnsRenamed({"opened": "count_ads", "closed": "count_end_ads"})
    return out.select(F.col("month").cast("int").alias("month"), F.col("count_ads").cast("long").alias("count_ads"),
                      F.col("count_end_ads").cast("long").alias("count_end_ads"),
                      round_half_up(ratio(F.col("count_ads"), F.col("count_end_ads")), 2).alias("diff"),
                      "avg_price", "avg_area")


def town_ranking(flats: DataFrame, listings: DataFrame, towns: DataFrame, metro_id: str = METRO_ID,
                 years: tuple[int, int] = PERIOD, min_ads: int = 20, tiers: int = 4) -> DataFrame:
    """Towns outside the metro with at least ``min_ads`` closed trimmed in-period
    listings: their means and a quartile by mean days on market."""
    rows = _trimmed_listings(flats, listings, years).where(
        F.col("city_id").isNotNull() & (F.col("city_id") != metro_id) & F.col("days_exposition").isNotNull())
    named = rows.join(towns, "city_id", "left")
    per_town = named.groupBy("city").agg(
        F.count("*").alias("count_ads"), F.avg(unit_price()).alias("avg_price"),
        F.avg("total_area").alias("avg_area"), F.avg("days_exposition").alias("avg_days_exposition"))
    kept = per_town.where(F.col("count_ads") >= min_ads) \
        .withColumn("prec_end_ads", F.when(F.col("city").isNull(), 0.0).otherwise(1.0)) \
        .withColumn("_null_city", F.col("city").isNull())
    ranked = quantile_tiers(kept, ["avg_days_exposition", "_null_city", "city"], tiers, out="rank")
    return ranked.select("city", "count_ads", "prec_end_ads", "avg_price", "avg_area", "avg_days_exposition", "rank")


# --- further listing analyses ------------------------------------------------------------

def listing_exposure_bands(listings: DataFrame) -> DataFrame:
    return listings.select("flat_id", "first_day_exposition", "days_exposition",
                           exposure_band(F.col("days_exposition")).alias("band"))


def town_yearly_price_index(flats: DataFrame, listings: DataFrame, towns: DataFrame) -> DataFrame:
    """Per town name and publication year: listings, exact median unit price, mean days."""
    rows = listings.join(flats.select("flat_id", "city_id", "total_area"), "flat_id") \
        .join(towns, "city_id", "left").withColumn("year", F.year("first_day_exposition")) \
        .withColumn("_ppm", F.when(F.col("total_area") > 0, F.col("last_price").cast("double") / F.col("total_area")))
    base = rows.groupBy("city", "year").agg(F.count("*").alias("listings"), F.avg("days_exposition").alias("avg_days"))
    medians = exact_percentiles(rows, "_ppm", [0.5], by=["city", "year"], method="cont") \
        .select(F.col("city").alias("_c"), F.col("year").alias("_y"), F.col("value").alias("median_price"))
    joined = base.join(medians, F.col("city").eqNullSafe(F.col("_c")) & (F.col("year") == F.col("_y")), "left")
    return joined.select("city", F.col("year").cast("int").alias("year"), "listings", "median_price", "avg_days")


def listings_active_by_month(listings: DataFrame) -> DataFrame:
    """Listings on the market at each month end, with openings and closings per month.

    open(d) = listings started on or before d minus those ended on or before d, so only
    monthly counts are needed: no listing is paired with any month but its own.
    """
    start = F.col("first_day_exposition")
    end = add_whole_days(start, F.col("days_exposition"))
    tagged = listings.select(F.trunc(start, "month").alias("_om"), F.trunc(end, "month").alias("_cm"),
                             F.trunc(F.when(end.isNotNull(), F.greatest(end, start)), "month").alias("_em"))
    opened = tagged.groupBy(F.col("_om").alias("month")).agg(F.count("*").alias("opened"))
    closed = tagged.where(F.col("_cm").isNotNull()).groupBy(F.col("_cm").alias("month")).agg(F.count("*").alias("closed"))
    ended = tagged.where(F.col("_em").isNotNull()).groupBy(F.col("_em").alias("month")).agg(F.count("*").alias("_ended"))
    span = listings.agg(F.trunc(F.min(start), "month").alias("_lo"), F.trunc(F.max(start), "month").alias("_hi"))
    months = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    grid = months.join(opened, "month", "left").join(closed, "month", "left").join(ended, "month", "left") \
        .fillna(0, ["opened", "closed", "_ended"])
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    return grid.select(F.last_day("month").alias("month_end"),
                       (F.sum("opened").over(running) - F.sum("_ended").over(running)).alias("open_listings"),
                       F.col("opened").cast("long").alias("opened"), F.col("closed").cast("long").alias("closed"))


def price_bands(flats: DataFrame, listings: DataFrame, towns: DataFrame, metro_id: str = METRO_ID,
                bands: list[tuple[float | None, str]] = PRICE_BANDS) -> DataFrame:
    """Per metro or region, town name and price-per-square-metre band: priced listings,
    their share of the town's priced listings, and mean unit price and area.

    Listings join their flat (a listing of an unknown flat has no area, so no unit
    price). The town share is a window over the aggregated rows, a few per town.
    """
    priced = listings.select("flat_id", "last_price").join(
        flats.select("flat_id", "city_id", "total_area"), "flat_id") \
        .withColumn("_ppm", unit_price()).where(F.col("_ppm").isNotNull())
    named = priced.join(towns, "city_id", "left")
    out = named.groupBy(metro_or_region(metro_id).alias("name_city"), "city",
                        price_band(F.col("_ppm"), bands).alias("price_band")).agg(
        F.count("*").alias("listings"), F.avg("_ppm").alias("avg_unit_price"),
        F.avg("total_area").alias("avg_area"))
    town = Window.partitionBy("name_city", "city")
    return out.select("name_city", "city", "price_band", "listings",
                      ratio(F.col("listings"), F.sum("listings").over(town)).alias("share_of_town"),
                      "avg_unit_price", "avg_area")


def town_unit_price_spread(flats: DataFrame, listings: DataFrame, towns: DataFrame) -> DataFrame:
    """Per town name (NULL for a flat of no known town): priced listings and the exact
    interpolated quartiles of price per square metre, with the interquartile range, the
    spread a valuation uses to tell a uniform market from a mixed one.

    ``listings`` must hold each listing once. The quartiles are ranked from unit prices
    counted per (town, value), range-split, so the metro's large share of all listings
    is not gathered into one task.
    """
    rows = listings.select("flat_id", "last_price").join(flats.select("flat_id", "city_id", "total_area"), "flat_id") \
        .join(towns, "city_id", "left").select("city", unit_price().alias("_ppm")).where(F.col("_ppm").isNotNull())
    profile = numeric_profile(rows, "_ppm", by=["city"], percentiles=[0.25, 0.5, 0.75],
                              names=["q1_price", "median_price", "q3_price"])
    return profile.select("city", F.col("count").alias("priced_listings"), "q1_price", "median_price", "q3_price",
                          (F.col("q3_price") - F.col("q1_price")).alias("iqr_price"))


def exposure_by_rooms(flats: DataFrame, listings: DataFrame) -> DataFrame:
    rows = listings.where(F.col("days_exposition").isNotNull()).join(flats.select("flat_id", "rooms"), "flat_id")
    profile = numeric_profile(rows, "days_exposition", by=["rooms"], percentiles=[0.5], names=["median_days"])
    return profile.select("rooms", F.col("rows").alias("closed_listings"), "median_days",
                          F.col("mean").alias("avg_days"))


def metro_vs_region_yearly(flats: DataFrame, listings: DataFrame, metro_id: str = METRO_ID) -> DataFrame:
    rows = flats_trimmed(flats).join(listings, "flat_id")
    out = rows.groupBy(F.year("first_day_exposition").cast("int").alias("year"),
                       metro_or_region(metro_id).alias("name_city")).agg(
        F.count("*").alias("listings"), ratio(F.count("days_exposition"), F.count("*")).alias("closed_share"),
        F.avg(unit_price()).alias("avg_price"), F.avg("days_exposition").alias("avg_days"))
    return out


def flats_quality_profile(flats: DataFrame) -> DataFrame:
    """Per measure column: missing, zero and implausible values, and the extremes."""
    stacked = flats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v"),
                 F.lit(lo).alias("_lo"), F.lit(hi).alias("_hi"))
        for c, (lo, hi) in PLAUSIBLE.items()])).alias("_s")).select("_s.*")
    return stacked.groupBy("column_name").agg(
        F.count("*").alias("rows"), F.count_if(F.col("_v").isNull()).alias("nulls"),
        F.count_if(F.col("_v") == 0).alias("zeros"), F.count_if(F.col("_v") < F.col("_lo")).alias("below"),
        F.count_if(F.col("_v") > F.col("_hi")).alias("above"),
        F.min("_v").alias("min_value"), F.max("_v").alias("max_value"))


def approx_unit_price_median_by_town(flats: DataFrame, listings: DataFrame, towns: DataFrame,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median unit price per town name, from mergeable quantile sketches."""
    rows = listings.join(flats.select("flat_id", "city_id", "total_area"), "flat_id") \
        .join(towns, "city_id", "left") \
        .select("city", F.when(F.col("total_area") > 0, F.col("last_price").cast("double") / F.col("total_area")).alias("_ppm")) \
        .where(F.col("_ppm").isNotNull())
    return rows.groupBy("city").agg(F.count("*").alias("listings"),
                                    F.percentile_approx("_ppm", 0.5, accuracy).alias("approx_median"))


# --- jobs over a data folder -------------------------------------------------------------

def _t(spark, data_dir):
    return Tables(spark, data_dir)


def date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_range(_t(spark, data_dir).listings)


def settlement_types_job(spark, data_dir):
    return settlement_types(_t(spark, data_dir).flats)


def exposure_profile_job(spark, data_dir):
    return exposure_profile(_t(spark, data_dir).distinct("listings"))


def closed_share_job(spark, data_dir):
    return closed_share(_t(spark, data_dir).distinct("listings"))


def metro_share_job(spark, data_dir):
    return metro_share(_t(spark, data_dir).flats)


def unit_price_profile_job(spark, data_dir):
    t = _t(spark, data_dir)
    return unit_price_profile(t.flats, t.distinct("listings"))


def area_profile_job(spark, data_dir):
    return area_profile(_t(spark, data_dir).flats)


def exposure_segments_job(spark, data_dir):
    t = _t(spark, data_dir)
    return exposure_segments(t.flats, t.distinct("listings", in_period()))


def seasonality_job(spark, data_dir):
    t = _t(spark, data_dir)
    return seasonality(t.flats, t.distinct("listings", in_period()))


def town_ranking_job(spark, data_dir):
    t = _t(spark, data_dir)
    return town_ranking(t.flats, t.distinct("listings", in_period()), t.towns)


def flat_outlier_bounds_job(spark, data_dir):
    return flat_outlier_bounds(_t(spark, data_dir).flats)


def flats_trimmed_job(spark, data_dir):
    return flats_trimmed(_t(spark, data_dir).flats)


def listing_exposure_bands_job(spark, data_dir):
    return listing_exposure_bands(_t(spark, data_dir).distinct("listings"))


def town_yearly_price_index_job(spark, data_dir):
    t = _t(spark, data_dir)
    return town_yearly_price_index(t.flats, t.distinct("listings"), t.towns)


def listings_active_by_month_job(spark, data_dir):
    return listings_active_by_month(_t(spark, data_dir).distinct("listings"))


def price_bands_job(spark, data_dir):
    t = _t(spark, data_dir)
    return price_bands(t.flats, t.distinct("listings"), t.towns)


def exposure_by_rooms_job(spark, data_dir):
    t = _t(spark, data_dir)
    return exposure_by_rooms(t.flats, t.distinct("listings"))


def metro_vs_region_yearly_job(spark, data_dir):
    t = _t(spark, data_dir)
    return metro_vs_region_yearly(t.flats, t.distinct("listings"))


def flats_quality_profile_job(spark, data_dir):
    return flats_quality_profile(_t(spark, data_dir).flats)


def town_unit_price_spread_job(spark, data_dir):
    t = _t(spark, data_dir)
    return town_unit_price_spread(t.flats, t.distinct("listings"), t.towns)


def approx_unit_price_median_by_town_job(spark, data_dir):
    t = _t(spark, data_dir)
    return approx_unit_price_median_by_town(t.flats, t.distinct("listings"), t.towns)
