"""The raw tables as catalogue tables, which every job reads when it is given no folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_root
from .schemas import CATALOGUE, SCHEMAS
from .tables import Tables


def publish(spark: SparkSession, data_dir: str) -> list[str]:
    """Write each raw table of ``data_dir`` to the catalogue as it is and return their names.

    A rerun replaces the tables. Their files lie under the output root.
    """
    tables, root = Tables(spark, data_dir), f"{output_root(spark)}/catalogue"
    for schema in sorted(set(CATALOGUE.values()) - {"default"}):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{root}/{schema}'")
    names = [f"{CATALOGUE[name]}.{name}" for name in SCHEMAS]
    for name, full in zip(SCHEMAS, names):
        tables.read(name).write.mode("overwrite").option("path", f"{root}/{full.replace('.', '/')}").saveAsTable(full)
    return names


def published_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows, different rows and columns of each catalogue table, from one pass over it."""
    def described(name: str) -> DataFrame:
        table = spark.table(name)
        return table.groupBy(*table.columns).agg(F.count("*").alias("_copies")).agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("_copies"), F.lit(0)).alias("row_count"),
            F.count("*").alias("distinct_rows"), F.lit(len(table.columns)).alias("column_count"))
    return reduce(DataFrame.union, map(described, names))


def publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_tables(spark, publish(spark, data_dir))
