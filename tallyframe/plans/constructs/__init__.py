"""Small queries over the raw tables, one per relational building block the reports use
(scans, projections, filters, joins, aggregates, windows, sorts and scalar functions).

Each states one construct on whole tables with the Spark idiom that scales: windows over
a hot key become aggregate-and-join or range-split scans, global orderings use the
distributed tiers, and exact percentiles use the counted-value ranking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import add_whole_days, calendar_months, full_month_field, parse_iso_date, ratio, round_half_up
from ...session import stage_table
from ...operators import exact_percentiles, key_scan, quantile_tiers, row_values
from ...sources import Tables

METRO_ID = "6X8I"
AS_OF = "2025-07-01"


def _t(spark, data_dir):
    return Tables(spark, data_dir)


# --- scans and derived tables ---------------------------------------------------------------

def all_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).players.alias("p").select("p.*")


def flats_with_town_name(spark, data_dir):
    t = _t(spark, data_dir)
    towns = t.towns.select("city_id", F.col("city").alias("town")).alias("tw")
    return t.flats.join(towns, "city_id", "left").select("flat_id", "town")


def players_spending_above_average(spark, data_dir):
    """Two named steps, the first read twice: per-player positive spend, then players
    above the mean of that spend."""
    spend = _t(spark, data_dir).distinct("purchases", F.col("amount") > 0).groupBy("player_id") \
        .agg(F.sum("amount").alias("spend"))
    mean = row_values(spend.agg(F.avg("spend").alias("_mean")))["_mean"]
    return spend.where(F.col("spend") > mean).select("player_id", "spend")


# --- projections, filters and predicates -------------------------------------------------------

def flats_with_unicode_aliases(spark, data_dir):
    return _t(spark, data_dir).flats.select(F.col("flat_id").alias("квартира"), F.col("total_area").alias("площадь"))


def listings_with_end_date(spark, data_dir):
    listings = _t(spark, data_dir).listings
    return listings.select("*", add_whole_days(F.col("first_day_exposition"), F.col("days_exposition")).alias("end_date"))


def nonzero_purchases(spark, data_dir):
    return _t(spark, data_dir).purchases.where(F.col("amount") != 0)


def metro_flats_with_balcony(spark, data_dir):
    flats = _t(spark, data_dir).flats
    return flats.where((F.col("city_id") == METRO_ID) & (F.col("rooms") >= 2) & (F.col("balcony") > 0))


def listings_closed_in_one_to_three_months(spark, data_dir):
    listings = _t(spark, data_dir).listings
    return listings.where(F.col("first_day_exposition").between(dt.date(2015, 1, 1), dt.date(2018, 12, 31))
                          & F.col("days_exposition").between(31, 90))


def listings_still_listed(spark, data_dir):
    return _t(spark, data_dir).listings.where(F.col("days_exposition").isNull() & F.col("last_price").isNotNull())


def players_with_payer_label(spark, data_dir):
    label = F.when(F.col("payer") == 1, "payer").when(F.col("payer") == 0, "non-payer")
    return _t(spark, data_dir).players.select("player_id", label.alias("payer_label"))


def item_share_of_all_purchases(spark, data_dir):
    purchases = _t(spark, data_dir).purchases
    total = row_values(purchases.agg(F.count("*").alias("_all")))["_all"]
    per_item = purchases.groupBy("item_code").agg(F.count("*").alias("purchases"))
    return per_item.select("item_code", "purchases", ratio(F.col("purchases"), total).alias("share"))


def flats_below_area_percentile(spark, data_dir):
    flats = _t(spark, data_dir).flats
    bound = row_values(exact_percentiles(flats, "total_area", [0.99]).agg(F.max("value").alias("_bound")))["_bound"]
    return flats.where(F.col("total_area") < bound)


# --- joins ------------------------------------------------------------------------------------

def players_with_race(spark, data_dir):
    t = _t(spark, data_dir)
    return t.players.join(t.races, "race_id", "left").select("race_id", "player_id", "payer", "race")


def players_with_race_both_keys(spark, data_dir):
    t = _t(spark, data_dir)
    p, r = t.players.alias("p"), t.races.alias("r")
    return p.join(r, F.col("p.race_id") == F.col("r.race_id"), "left") \
        .select("p.player_id", F.col("p.race_id").alias("player_race_id"), F.col("r.race_id").alias("race_race_id"), "r.race")


def enrolments_with_submission_counts(spark, data_dir):
    t = _t(spark, data_dir)
    counts = t.distinct("homework_done").join(t.homework_links.select("homework_id", "course_id"), "homework_id") \
        .groupBy("student_id", "course_id").agg(F.count("*").alias("submissions"))
    return t.enrolments.join(counts, ["student_id", "course_id"], "left") \
        .select("student_id", "course_id", "created_at", "submissions")


def players_purchase_counts_right_join(spark, data_dir):
    """Purchases right-joined to players: each player with its count of purchase rows
    (counting the left key, so players without purchases count 0)."""
    t = _t(spark, data_dir)
    per_player = t.purchases.groupBy("player_id").agg(F.count("*").alias("purchases"))
    return per_player.join(t.players.select("player_id"), "player_id", "right") \
        .select("player_id", F.coalesce("purchases", F.lit(0)).alias("purchases"))


def positive_purchases_of_known_players(spark, data_dir):
    t = _t(spark, data_dir)
    return t.purchases.where(F.col("amount") > 0).join(t.players.select("player_id", "payer"), "player_id") \
        .select("transaction_id", "player_id", "payer", "amount")


def metro_listings(spark, data_dir):
    t = _t(spark, data_dir)
    return t.listings.join(t.flats.where(F.col("city_id") == METRO_ID), "flat_id", "left_semi")


def purchases_with_player_total(spark, data_dir):
    """Each purchase with its player's amount total. The totals are written before the join,
    so that adaptive execution can split the rows of a player with very many purchases."""
    purchases = _t(spark, data_dir).purchases
    totals = stage_table(purchases.groupBy("player_id").agg(F.sum("amount").alias("player_total")))
    return purchases.join(totals, "player_id").select("transaction_id", "player_id", "amount", "player_total")


# --- aggregations ------------------------------------------------------------------------------

def flats_overall_profile(spark, data_dir):
    return _t(spark, data_dir).flats.agg(F.count("*").alias("flats"), F.sum("rooms").alias("rooms"),
                                         F.max("total_area").alias("max_area"))


def listings_per_year_and_month(spark, data_dir):
    d = F.col("first_day_exposition")
    return _t(spark, data_dir).listings.groupBy(F.year(d).alias("year"), F.month(d).alias("month")) \
        .agg(F.count("*").alias("listings"))


def distinct_player_items(spark, data_dir):
    return _t(spark, data_dir).purchases.select("player_id", "item_code").distinct()


def purchase_rows(spark, data_dir):
    return _t(spark, data_dir).purchases.agg(F.count("*").alias("rows"))


def listings_with_duration(spark, data_dir):
    return _t(spark, data_dir).listings.agg(F.count("days_exposition").alias("closed"))


def distinct_buyers(spark, data_dir):
    return _t(spark, data_dir).purchases.agg(F.count_distinct("player_id").alias("buyers"))


def refunds_per_item(spark, data_dir):
    return _t(spark, data_dir).purchases.groupBy("item_code").agg(F.count_if(F.col("amount") < 0).alias("refunds"))


def positive_buyers_per_item(spark, data_dir):
    return _t(spark, data_dir).purchases.groupBy("item_code").agg(
        F.count_distinct(F.when(F.col("amount") > 0, F.col("player_id"))).alias("buyers"))


def distinct_purchase_records(spark, data_dir):
    purchases = _t(spark, data_dir).purchases
    return purchases.agg(F.count_distinct(F.struct(*purchases.columns)).alias("records"))


def item_matched_purchase_rows(spark, data_dir):
    t = _t(spark, data_dir)
    per_item = t.purchases.groupBy("item_code").agg(F.count("*").alias("_n"))
    return t.game_items.join(per_item, "item_code", "left") \
        .select("item_code", F.coalesce("_n", F.lit(0)).alias("purchases"))


def amount_per_item(spark, data_dir):
    return _t(spark, data_dir).purchases.groupBy("item_code").agg(F.sum("amount").alias("amount"))


def listing_extremes(spark, data_dir):
    return _t(spark, data_dir).listings.agg(
        F.min("first_day_exposition").alias("first_day"), F.max("first_day_exposition").alias("last_day"),
        F.min("last_price").alias("min_price"), F.max("last_price").alias("max_price"))


def mean_area_per_settlement_type(spark, data_dir):
    return _t(spark, data_dir).flats.groupBy("settlement_type").agg(F.avg("total_area").alias("avg_area"))


def amount_deviation_per_item(spark, data_dir):
    return _t(spark, data_dir).purchases.groupBy("item_code").agg(F.stddev_samp("amount").alias("stddev"))


def median_rooms_per_settlement_type(spark, data_dir):
    out = exact_percentiles(_t(spark, data_dir).flats, "rooms", [0.5], by=["settlement_type"], method="disc")
    return out.select("settlement_type", F.col("value").cast("int").alias("median_rooms"))


def interpolated_median_area_per_settlement_type(spark, data_dir):
    out = exact_percentiles(_t(spark, data_dir).flats, "total_area", [0.5], by=["settlement_type"], method="cont")
    return out.select("settlement_type", F.col("value").alias("median_area"))


# --- windows -----------------------------------------------------------------------------------

def race_share_of_players(spark, data_dir):
    """Players per race and their share of all players; the grand total is a window over
    the grouped rows (one row per race)."""
    per_race = _t(spark, data_dir).players.groupBy("race_id").agg(F.count("*").alias("players"))
    total = F.sum("players").over(Window.partitionBy())
    return per_race.select("race_id", "players", ratio(F.col("players"), total).alias("share"))


def enrolment_rows_per_pair(spark, data_dir):
    """Each enrolment row with the row count of its (student, course) pair; equal to a count
    over a window partitioned by the pair. The counts are written before they are joined back,
    so that adaptive execution can split a pair with very many rows."""
    enrolments = _t(spark, data_dir).enrolments.select("student_id", "course_id", "created_at")
    counts = stage_table(enrolments.groupBy("student_id", "course_id").agg(F.count("created_at").alias("pair_rows")))
    return enrolments.join(counts, ["student_id", "course_id"]).select("student_id", "course_id", "created_at",
                                                                      "pair_rows")


def purchases_with_player_mean(spark, data_dir):
    """Each purchase with its player's mean amount; equal to an average over a window
    partitioned by player. The means are written before they are joined back, so that adaptive
    execution can split the rows of a player with very many purchases."""
    purchases = _t(spark, data_dir).purchases
    means = stage_table(purchases.groupBy("player_id").agg(F.avg("amount").alias("player_mean")))
    return purchases.join(means, "player_id").select("transaction_id", "player_id", "amount", "player_mean")


def purchases_with_previous_time(spark, data_dir):
    purchases = _t(spark, data_dir).distinct("purchases").select("transaction_id", "player_id", "purchased_at")
    scanned = key_scan(purchases, "player_id", ["purchased_at", "transaction_id"], ["purchased_at"])
    return scanned.select("transaction_id", "player_id", "purchased_at",
                          F.col("_prev_purchased_at").alias("previous_purchased_at"))


def flats_area_quartiles(spark, data_dir):
    """Area quartiles of all flats, NULL areas first (ascending order), ties by flat id."""
    flats = _t(spark, data_dir).flats.select("flat_id", "total_area")
    return quantile_tiers(flats, ["total_area", "flat_id"], 4, out="quartile")


# --- sorts ---------------------------------------------------------------------------------------

def items_by_sales_descending(spark, data_dir):
    per_item = _t(spark, data_dir).purchases.groupBy("item_code").agg(F.count("*").alias("sales"))
    return per_item.orderBy(F.desc_nulls_first("sales"), F.asc_nulls_first("item_code"))


def towns_by_name_ascending(spark, data_dir):
    t = _t(spark, data_dir)
    per_town = t.flats.groupBy("city_id").agg(F.count("*").alias("flats")).join(t.towns, "city_id", "left")
    return per_town.select("city", "flats").orderBy(F.asc_nulls_last("city"), F.asc("flats"))


# --- scalar functions ------------------------------------------------------------------------------

def payer_ratio_per_race(spark, data_dir):
    per_race = _t(spark, data_dir).players.groupBy("race_id").agg(
        F.count_if(F.col("payer") == 1).alias("payers"), F.count("*").alias("players"))
    return per_race.select("race_id", ratio(F.col("payers"), F.col("players")).alias("payer_ratio"))


def listing_unit_prices(spark, data_dir):
    t = _t(spark, data_dir)
    rows = t.listings.join(t.flats.select("flat_id", "total_area"), "flat_id")
    return rows.select("flat_id", F.try_divide(F.col("last_price").cast("double"), F.col("total_area")).alias("unit_price"),
                       (F.col("days_exposition") * 100).alias("days_x100"))


def rounded_mean_area_per_settlement_type(spark, data_dir):
    return _t(spark, data_dir).flats.groupBy("settlement_type").agg(
        round_half_up(F.avg("total_area"), 2).alias("avg_area"))


def balconies_or_zero(spark, data_dir):
    return _t(spark, data_dir).flats.select("flat_id", F.coalesce("balcony", F.lit(0)).alias("balcony"))


def purchase_and_course_dates(spark, data_dir):
    t = _t(spark, data_dir)
    per_day = t.purchases.groupBy(F.col("purchased_at").cast("date").alias("day")).agg(F.count("*").alias("purchases"))
    starts = t.courses.groupBy(parse_iso_date(F.col("starts_at")).alias("day")).agg(F.count("*").alias("course_starts"))
    return per_day.join(starts, "day", "full_outer")


def arrival_lag_days(spark, data_dir):
    return _t(spark, data_dir).purchases.select(
        "transaction_id", F.datediff(F.col("received_at").cast("date"), F.col("purchased_at").cast("date")).alias("lag_days"))


def listing_end_dates(spark, data_dir):
    listings = _t(spark, data_dir).listings
    return listings.select("flat_id", "first_day_exposition",
                           add_whole_days(F.col("first_day_exposition"), F.col("days_exposition")).alias("end_date"))


def listings_per_year_start(spark, data_dir):
    listings = _t(spark, data_dir).listings
    return listings.groupBy(F.trunc("first_day_exposition", "year").alias("year_start")).agg(F.count("*").alias("listings"))


def purchases_per_year_and_month(spark, data_dir):
    ts = F.col("purchased_at")
    return _t(spark, data_dir).purchases.groupBy(F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month")) \
        .agg(F.count("*").alias("purchases"))


def enrolment_age_days(spark, data_dir, as_of=None):
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return _t(spark, data_dir).enrolments.select(
        "student_id", "course_id", "created_at", F.datediff(today, F.col("created_at").cast("date")).alias("age_days"))


def enrolment_month_field(spark, data_dir, as_of=AS_OF):
    a = F.lit(as_of).cast("date")
    return _t(spark, data_dir).enrolments.select("student_id", "course_id", "created_at",
                                                  full_month_field(F.col("created_at"), a).alias("month_field"))


def enrolments_older_than_a_month(spark, data_dir, as_of=AS_OF):
    a = F.lit(as_of).cast("date")
    start = F.col("created_at").cast("date")
    m = calendar_months(start, a)
    over = (m > 1) | ((m == 1) & (F.dayofmonth(start) != F.dayofmonth(a)))
    return _t(spark, data_dir).enrolments.select("student_id", "course_id", "created_at", over.alias("over_a_month"))
