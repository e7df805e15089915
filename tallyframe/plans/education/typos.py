"""Surnames in one city that differ by a typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions import normalise_name
from ...session import stage_table
from ...sources import Tables

FEMININE_ENDING = "а"


def _shortened(names: DataFrame, most: int) -> DataFrame:
    """Each name with up to ``most`` characters left out, as ``variant``."""
    every = found = names.withColumn("variant", F.col("name"))
    for _ in range(most):
        size = F.length("variant")
        without = F.transform(F.sequence(F.lit(1), size), lambda k: F.concat(
            F.substring("variant", F.lit(1), k - 1), F.substring("variant", k + 1, size)))
        found = found.where(size > 0).withColumn("variant", F.explode(F.array_distinct(without)))
        every = every.union(found)
    return every.distinct()


def surname_typo_pairs(students: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs of surnames in a city that at most ``max_edits`` edits turn into each other.

    An edit inserts, deletes or replaces a character. Two such names become equal when at most that
    many characters are left out of each, so names meet on what is left of them, and the true
    distance is checked afterwards. Names are counted per city first, so a common one is a single
    row. A name and its feminine form are no pair. Students without a city form a group.
    """
    names = stage_table(students.select("city", normalise_name(F.col("last_name")).alias("name")).where("name != ''")
                        .groupBy("city", "name").agg(F.count("*").alias("students")))
    variants = stage_table(_shortened(names, max_edits).withColumn("place", F.struct("city")))
    one, other = (variants.select("place", "variant", F.col("name").alias(f"name_{x}"), F.col("students").alias(f"students_{x}")) for x in "ab")
    pairs = one.join(other, ["place", "variant"]).where("name_a < name_b").drop("variant").distinct()
    return pairs.withColumn("edits", F.levenshtein("name_a", "name_b")).where(
        (F.col("edits") <= max_edits) & (F.concat("name_a", F.lit(FEMININE_ENDING)) != F.col("name_b"))).select(
        "place.city", "name_a", "name_b", "edits", "students_a", "students_b")


def surname_typo_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return surname_typo_pairs(Tables(spark, data_dir).students)
