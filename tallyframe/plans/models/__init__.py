"""Models learned from the tables with Spark ML: payer propensity, listing unit price and
buyer segments.

Features are built with DataFrame aggregates (one row per player or flat), fitting is
distributed by Spark ML, and every row is scored by the fitted pipeline inside the JVM. The
features are written once, for all fitting stages and the scoring to read.
Rows are split into training and held-out sets by a hash of their key, so the split is
stable across runs and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators import with_row
from ...session import stage_table
from ...sources import Tables
from .._common import race_names

HOLDOUT_BUCKETS = 5  # one key in five is held out


def holdout(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(HOLDOUT_BUCKETS)) == 0


# --- payer propensity ---------------------------------------------------------------------

def payer_features(players: DataFrame, purchases: DataFrame, races: DataFrame) -> DataFrame:
    """One row per player: race name, days since registration (to the latest purchase in
    the data) and purchase behaviour."""
    per_player = purchases.groupBy("player_id").agg(
        F.count("*").alias("purchases"), F.count_if(F.col("amount") > 0).alias("positive"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("net_amount"),
        F.min("purchased_at").alias("_first"), F.max("purchased_at").alias("_last"))
    latest = purchases.agg(F.max("purchased_at").alias("_ref"))  # one row
    rows = with_row(race_names(players, races).join(per_player, "player_id", "left"), latest)
    return rows.select(
        "player_id", "payer", F.coalesce("race", F.lit("unknown")).alias("race"),
        F.datediff("_ref", "registered_at").cast("double").alias("registration_days"),
        F.log1p(F.coalesce("purchases", F.lit(0))).alias("log_purchases"),
        F.log1p(F.coalesce("positive", F.lit(0))).alias("log_positive"),
        F.log1p(F.coalesce("refunds", F.lit(0))).alias("log_refunds"),
        (F.signum(F.coalesce("net_amount", F.lit(0.0))) * F.log1p(F.abs(F.coalesce("net_amount", F.lit(0.0)))))
        .alias("signed_log_spend"),
        F.coalesce(F.datediff("_last", "_first"), F.lit(0)).cast("double").alias("active_days"),
        holdout("player_id").alias("is_holdout"))


def payer_propensity(players: DataFrame, purchases: DataFrame, races: DataFrame) -> DataFrame:
    """Fit a logistic regression of the payer flag on training players; score everyone."""
    data = stage_table(payer_features(players, purchases, races).withColumn("label", F.col("payer").cast("double")))
    numeric = ["registration_days", "log_purchases", "log_positive", "log_refunds", "signed_log_spend", "active_days"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="race", outputCol="race_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["race_idx"], outputCols=["race_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric, outputCol="numeric_vec"),
        StandardScaler(inputCol="numeric_vec", outputCol="numeric_scaled", withMean=True),
        VectorAssembler(inputCols=["race_vec", "numeric_scaled"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(data.where(~F.col("is_holdout")))
    scored = model.transform(data)
    return scored.select("player_id", "payer", "race", vector_to_array("probability")[1].alias("payer_probability"),
                         F.col("prediction").cast("int").alias("predicted_payer"), "is_holdout")


# --- listing unit price ---------------------------------------------------------------------

def listing_features(flats: DataFrame, listings: DataFrame, towns: DataFrame) -> DataFrame:
    """One row per flat (and listing, where it has one) with town, measures, listing date
    and the observed price per square metre."""
    rows = flats.join(listings, "flat_id", "left").join(towns, "city_id", "left")
    date = F.col("first_day_exposition")
    return rows.select(
        "flat_id", F.coalesce("city", F.lit("unknown")).alias("town"),
        "total_area", F.col("rooms").cast("double").alias("rooms"), F.col("balcony").cast("double").alias("balcony"),
        "ceiling_height",
        (F.year(date) + (F.dayofyear(date) - 1) / 366.0).alias("listed_year"),
        F.when(F.col("total_area") > 0, F.col("last_price").cast("double") / F.col("total_area")).alias("price_per_meter"),
        holdout("flat_id").alias("is_holdout"))


def listing_price(flats: DataFrame, listings: DataFrame, towns: DataFrame) -> DataFrame:
    """Fit a ridge regression of price per square metre on training listings and predict
    it for every flat. Towns are one-hot encoded (the ridge penalty shrinks towns with few
    listings towards the overall level); missing measures get training medians plus a
    missing flag."""
    data = listing_features(flats, listings, towns)
    numeric = ["total_area", "rooms", "balcony", "ceiling_height", "listed_year"]
    imputed = [f"{c}_filled" for c in numeric]
    flags = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in numeric]
    data = stage_table(data.select("*", *flags))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="town", outputCol="town_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["town_idx"], outputCols=["town_vec"], handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=[*imputed, *[f"{c}_missing" for c in numeric]], outputCol="numeric_vec"),
        StandardScaler(inputCol="numeric_vec", outputCol="numeric_scaled", withMean=True),
        VectorAssembler(inputCols=["town_vec", "numeric_scaled"], outputCol="features"),
        LinearRegression(labelCol="price_per_meter", regParam=0.3, elasticNetParam=0.0, standardization=False),
    ])
    train = data.where(~F.col("is_holdout") & F.col("price_per_meter").isNotNull())
    model = pipeline.fit(train)
    return model.transform(data).select("flat_id", "town", "price_per_meter",
                                        F.col("prediction").alias("predicted_price_per_meter"), "is_holdout")


# --- buyer segments --------------------------------------------------------------------------

def buyer_features(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """One row per registered buyer: positive purchases, spend and mean days between
    purchases (last - first date over purchases - 1, which telescopes the gaps)."""
    day = F.col("purchased_at").cast("date")
    per_player = purchases.where(F.col("amount") > 0).groupBy("player_id").agg(
        F.count("*").alias("purchases"), F.sum("amount").cast("double").alias("spend"),
        F.min(day).alias("_first"), F.max(day).alias("_last"))
    rows = per_player.join(players.select("player_id"), "player_id")
    gap = F.when(F.col("purchases") > 1, F.datediff("_last", "_first") / (F.col("purchases") - 1)).otherwise(F.lit(0.0))
    return rows.select("player_id", "purchases", "spend", gap.alias("avg_gap_days"))


def buyer_segments(purchases: DataFrame, players: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """k-means (iterative, distributed) on standardised log frequency, log spend and gap."""
    data = stage_table(buyer_features(purchases, players).select(
        "*", F.log1p("purchases").alias("_f"), F.log1p("spend").alias("_s"), F.log1p("avg_gap_days").alias("_g")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_f", "_s", "_g"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, maxIter=50, predictionCol="segment"),
    ])
    model = pipeline.fit(data)
    return model.transform(data).select("player_id", F.col("segment").cast("int").alias("segment"),
                                        "purchases", "spend", "avg_gap_days")


# --- jobs over a data folder -----------------------------------------------------------------

def payer_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payer_propensity(t.players, t.distinct("purchases"), t.races)


def listing_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listing_price(t.flats, t.distinct("listings"), t.towns)


def buyer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return buyer_segments(t.distinct("purchases"), t.players)
