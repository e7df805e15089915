"""Listings against what was known or on offer at their time, and lasting shifts of price levels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import month_start, ratio
from ...operators import as_of_join, exact_percentiles, global_prefix
from ...session import stage_table
from ...sources import Tables

BLOCK_LISTINGS = 4096  # cheaper listings that one is compared with directly
OPEN_END = 2**31 - 1


def priced_listings(listings: DataFrame, flats: DataFrame) -> DataFrame:
    """Listings of known flats with a price and an area, and their price per square metre."""
    return listings.where("last_price > 0").join(
        flats.where("total_area > 0").select("flat_id", "city_id", "rooms", "total_area"), "flat_id").withColumn(
        "unit_price", F.col("last_price").cast("double") / F.col("total_area"))


def monthly_medians(priced: DataFrame) -> DataFrame:
    """``city_id, month, median`` of the price per square metre, for months with listings."""
    rows = priced.select("city_id", month_start(F.col("first_day_exposition")).alias("month"), "unit_price")
    return exact_percentiles(rows, "unit_price", [0.5], ["city_id", "month"], "cont", out="median").select("city_id", "month", "median")


def listing_price_at_publication(listings: DataFrame, flats: DataFrame) -> DataFrame:
    """Each listing's price per square metre against the latest median of its town that was known.

    A month's median is known once the month is over, so later listings change no row. Only months
    and towns are looked up in time order; listings then meet that small table.
    """
    priced = stage_table(priced_listings(listings, flats).withColumn("_month", month_start(F.col("first_day_exposition"))))
    medians = stage_table(monthly_medians(priced))
    facts = medians.select("city_id", F.col("month").alias("known_month"), F.col("median").alias("known_median"))
    known = as_of_join(medians.select(F.col("city_id"), F.col("month")), facts, ["city_id"], "month", "known_month",
                       ["known_month", "known_median"], before=True).withColumnRenamed("city_id", "_city")
    same = F.col("city_id").eqNullSafe(F.col("_city")) & (F.col("_month") == F.col("month"))
    return priced.join(known, same).select(
        "flat_id", "city_id", "first_day_exposition", "unit_price", "known_month", "known_median",
        ratio(F.col("unit_price"), F.col("known_median")).alias("price_ratio"))


def _compare_block(table: pa.Table) -> pa.Table:
    """Within one block of prices: listings on offer at the same time, and those that cost less.

    The first are only counted where the block is the whole market.
    """
    price, start, stop, copies = (table.column(c).to_numpy() for c in ("unit_price", "start", "stop", "copies"))
    whole = table.column("small")[0].as_py()
    rivals, cheaper = np.zeros(len(price), np.int64), np.zeros(len(price), np.int64)
    used = price < (np.inf if whole else price.max())  # fewer than a block's size, however many share the highest price
    for at in range(0, len(price), 1024):
        p, a, b = (x[at:at + 1024, None] for x in (price, start, stop))
        together = (start[used] <= b) & (stop[used] >= a)
        cheaper[at:at + 1024] = (together & (price[used] < p)) @ copies[used]
        if whole:
            rivals[at:at + 1024] = together @ copies[used] - 1
    return table.append_column("rivals", pa.array(rivals)).append_column("cheaper", pa.array(cheaper))


def listing_competition(listings: DataFrame, flats: DataFrame, block_listings: int = BLOCK_LISTINGS) -> DataFrame:
    """For each listing, how many of the same town and room count were on the market on one of its
    days at least, and how many of these had a lower price per square metre.

    Rivals are counted, not paired. Markets of up to ``block_listings`` are compared listing by listing.
    A larger one is cut into blocks of about that size by price, and only the own block is compared:
    daily counts answer for the others, as those on offer at the same time are those that opened by
    the listing's last day, less those that had closed before its first.
    """
    start = F.datediff("first_day_exposition", F.lit("1970-01-01").cast("date"))
    days = F.floor("days_exposition")
    rows = stage_table(priced_listings(listings, flats).select(
        "flat_id", F.to_json(F.struct("city_id", "rooms")).alias("market"), "unit_price", start.alias("start"),
        F.when(days.isNull(), OPEN_END).otherwise(F.least(start + days - 1, F.lit(OPEN_END))).cast("int").alias("stop")))
    offer = ["market", "unit_price", "start", "stop"]
    offers = stage_table(rows.where("stop >= start").groupBy(*offer).agg(F.count("*").alias("copies")))
    prices, _ = global_prefix(offers.groupBy("market", "unit_price").agg(F.sum("copies").alias("n")), ["market", "unit_price"], "n", "below")
    prices = stage_table(prices)
    markets = prices.groupBy("market").agg(
        F.min("below").alias("first"), F.max("below").alias("last"), (F.sum("n") <= block_listings).alias("small"))
    block = F.when(F.col("small"), 0).otherwise(F.floor((F.col("below") - F.col("first")) / block_listings))
    placed = offers.join(prices.join(markets, "market").select("market", "unit_price", "small", block.alias("block")), ["market", "unit_price"])
    schema = placed.selectExpr("*", "0L as rivals", "0L as cheaper").schema
    compared = stage_table(placed.groupBy("market", "block").applyInArrow(_compare_block, schema))
    found = compared.where("small").select(*offer, "rivals", "cheaper")
    large = compared.where("not small")
    if not large.isEmpty():
        blocks = markets.where("not small").select("market", F.explode(F.sequence(
            F.lit(0).cast("long"), F.floor((F.col("last") - F.col("first")) / block_listings) + 1)).alias("block"))
        found = found.union(_with_other_blocks(large, blocks).select(*offer, "rivals", "cheaper"))
    return rows.join(stage_table(found), offer, "left").select(
        "flat_id", F.coalesce("rivals", F.lit(0)).alias("rivals"), F.coalesce("cheaper", F.lit(0)).alias("cheaper"))


def _with_other_blocks(compared: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add what the other blocks of large markets hold, from openings and closings by day.

    These are summed up to each day and over all lower blocks. ``blocks`` lists each market's blocks and
    an empty one above them, whose sums are those of the whole market.
    """
    first_day, last_day = compared.agg(F.min("start"), F.max(F.greatest("start", F.when(F.col("stop") < OPEN_END, F.col("stop"))))).first()
    none = F.lit(0).cast("long")
    opened = compared.select("market", "block", F.col("start").alias("day"), F.col("copies").alias("opened"), none.alias("closed"))
    closed = compared.where(F.col("stop") < OPEN_END).select("market", "block", "stop", none, "copies")
    every_day = blocks.select("market", "block", F.explode(F.sequence(F.lit(first_day - 1), F.lit(last_day))), none, none)
    by_day = Window.partitionBy("market", "block").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    lower = Window.partitionBy("market", "day").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = opened.union(closed).union(every_day).groupBy("market", "block", "day").agg(*(F.sum(c).alias(c) for c in ("opened", "closed")))
    sums = sums.withColumns({c: F.sum(c).over(by_day) for c in ("opened", "closed")})
    sums = stage_table(sums.withColumns({c: F.coalesce(F.sum(c).over(lower), none) for c in ("opened", "closed")}))
    whole = sums.groupBy("market", "day").agg(*(F.max_by(c, "block").alias(c) for c in ("opened", "closed")))
    found = compared.withColumns({"_until": F.least("stop", F.lit(last_day)), "_before": F.col("start") - 1})
    for table, keys, mark in ((sums, ["market", "block"], "lower"), (whole, ["market"], "all")):
        for column, day in (("opened", "_until"), ("closed", "_before")):
            found = found.join(table.select(*keys, F.col("day").alias(day), F.col(column).alias(f"{mark}_{column}")), [*keys, day])
    return found.withColumns({"rivals": F.col("all_opened") - F.col("all_closed") - 1,
                              "cheaper": F.col("cheaper") + F.col("lower_opened") - F.col("lower_closed")})


def lasting_shifts(values: np.ndarray, shortest: int) -> list[int]:
    """Where to cut a series into runs of at least ``shortest`` values, so that the squared distances
    from the runs' means plus a penalty per cut are least. Ties: fewer cuts, then earlier ones.

    The penalty is three times the noise, taken from neighbouring values, and grows with the
    logarithm of the length.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    values = values / np.abs(values).max()
    penalty = 1.5 * np.mean(np.diff(values) ** 2) * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values - values.mean(), (values - values.mean()) ** 2))
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * n
    for end in range(shortest, n + 1):
        starts = [k for k in range(end - shortest + 1) if best[k] is not None]
        options = []
        for k in starts:
            spread = squares[end] - squares[k] - (sums[end] - sums[k]) ** 2 / (end - k)
            cost, cuts = best[k]
            options.append((cost + max(spread, 0.0) + (penalty if k else 0.0), [*cuts, k] if k else []))
        least = min(cost for cost, _ in options)
        best[end] = (least, min((cuts for cost, cuts in options if cost <= least + 1e-12), key=lambda x: (len(x), x)))
    return best[n][1]


def town_price_breaks(listings: DataFrame, flats: DataFrame, min_months: int = 3) -> DataFrame:
    """Months in which a town's median price per square metre shifted lastingly, with the mean level
    before and after. A town's series has one value per month, so it fits in one task."""
    def run(town: pa.Table) -> pa.Table:
        town = town.sort_by("month")
        values = town.column("median").to_numpy()
        cuts = lasting_shifts(values, min_months)
        levels = [float(part.mean()) for part in np.split(values, cuts)]
        return town.select(["city_id", "month"]).take(pa.array(cuts, pa.int64())).append_column(
            "price_before", pa.array(levels[:-1], pa.float64())).append_column("price_after", pa.array(levels[1:], pa.float64()))

    return monthly_medians(priced_listings(listings, flats)).groupBy("city_id").applyInArrow(
        run, "city_id string, month date, price_before double, price_after double")


def listing_price_at_publication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listing_price_at_publication(t.distinct("listings"), t.flats)


def listing_competition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listing_competition(t.distinct("listings"), t.flats)


def town_price_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return town_price_breaks(t.distinct("listings"), t.flats)
