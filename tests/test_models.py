from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tallyframe.plans import models

from .conftest import data_dir


def test_payer_propensity_beats_chance_on_held_out_players(spark):
    scored = models.payer_propensity_job(spark, data_dir("sf0.01")).cache()
    assert scored.count() == scored.select("player_id").distinct().count()
    held = scored.where("is_holdout").withColumn("label", F.col("payer").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="payer_probability", labelCol="label").evaluate(held)
    assert auc > 0.6, auc


def test_listing_price_beats_the_mean_on_held_out_listings(spark):
    out = models.listing_price_job(spark, data_dir("sf0.01")).cache()
    flats = spark.read.parquet(f"{data_dir('sf0.01')}/flats.parquet").count()
    assert out.select("flat_id").distinct().count() == flats
    assert out.where(F.col("predicted_price_per_meter").isNull()).count() == 0
    train_mean = out.where(~F.col("is_holdout")).agg(F.avg("price_per_meter")).first()[0]
    held = out.where(F.col("is_holdout") & F.col("price_per_meter").isNotNull())
    model_err, mean_err = held.agg(
        F.avg((F.col("price_per_meter") - F.col("predicted_price_per_meter")) ** 2),
        F.avg((F.col("price_per_meter") - F.lit(train_mean)) ** 2)).first()
    assert model_err < mean_err, (model_err, mean_err)


def test_buyer_segments_cover_every_buyer_once(spark):
    out = models.buyer_segments_job(spark, data_dir("sf0.01")).cache()
    assert out.count() == out.select("player_id").distinct().count()
    assert out.select("segment").distinct().count() == 4
    logs = [F.log1p(c).alias(c) for c in ("purchases", "spend", "avg_gap_days")]
    vec = VectorAssembler(inputCols=["purchases", "spend", "avg_gap_days"], outputCol="features") \
        .transform(out.select(*logs, F.col("segment").alias("prediction")))
    assert ClusteringEvaluator().evaluate(vec) > 0.2  # segments without meaning score about 0
