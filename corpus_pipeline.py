"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. Its result is written and read back, so a lost
executor costs one stage at most. Null texts are judged like empty ones, rows that share an id are
judged by their own texts, and an empty table stays empty.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import packing, quality, simhash, toxicity
from tallyframe.session import stage_table

MOST_TOXIC = 0.5
LEAST_QUALITY = 0.7


def _labelled(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic, judged by all labelled documents in ``folder``. All stay if none
    of these is marked as toxic, or all are."""
    score = toxicity.toxicity(toxicity.learn(*_labelled(spark, folder)))
    return docs.where(score("text") < MOST_TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality, judged by all labelled documents in ``folder``. All stay if these
    don't show both good and poor quality."""
    model = quality.learn(*_labelled(spark, folder))
    if not model.telling:
        return docs
    score = quality.quality(model)
    return docs.where(score("text") >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; different texts that share an id both stay."""
    return simhash.without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("drop toxic documents", drop_toxic), ("drop poor documents", drop_poor),
          ("drop near-duplicates", drop_near_duplicates), ("pack sequences", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder))
    return docs
