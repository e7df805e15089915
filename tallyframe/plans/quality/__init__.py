"""Data checks run before reporting: references that point nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...sources import Tables

# (child table, column, parent table, parent column) for every reference the reports follow.
RELATIONS = [
    ("purchases", "player_id", "players", "player_id"),
    ("purchases", "item_code", "game_items", "item_code"),
    ("players", "race_id", "races", "race_id"),
    ("enrolments", "student_id", "students", "student_id"),
    ("enrolments", "course_id", "courses", "course_id"),
    ("homework_done", "student_id", "students", "student_id"),
    ("homework_done", "homework_id", "homework_links", "homework_id"),
    ("homework_links", "course_id", "courses", "course_id"),
    ("flats", "city_id", "towns", "city_id"),
    ("listings", "flat_id", "flats", "flat_id"),
]


def reference_check(child: DataFrame, column: str, parent: DataFrame, parent_column: str, relation: str) -> DataFrame:
    """One row: child rows, rows with a NULL reference, rows and distinct values that
    point to no parent row.

    Child rows are counted per value first (a partial aggregate), so a value repeated a
    billion times reaches the join as one row.
    """
    per_value = child.groupBy(F.col(column).alias("_v")).agg(F.count("*").alias("_n"))
    parents = parent.select(F.col(parent_column).alias("_v")).where(F.col("_v").isNotNull()).distinct() \
        .withColumn("_found", F.lit(True))
    checked = per_value.join(parents, "_v", "left")
    orphan = F.col("_v").isNotNull() & F.col("_found").isNull()
    return checked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "*")


def reference_integrity_report(tables: Tables) -> DataFrame:
    """One row per reference, named ``child.column->parent``. Every table is read with its
    declared schema, so a missing declared column fails the run."""
    rows = [reference_check(tables.read(c), col, tables.read(p), pcol, f"{c}.{col}->{p}")
            for c, col, p, pcol in RELATIONS]
    return reduce(DataFrame.unionByName, rows)


def reference_integrity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_integrity_report(Tables(spark, data_dir))
