"""Joining each row to the latest fact known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table
from .ordering import BUCKET, add_range_bucket


def as_of_join(rows: DataFrame, facts: DataFrame, by: list[str], time: str, fact_time: str, values: list[str],
               before: bool = False, target_rows: int | None = None) -> DataFrame:
    """Add ``values`` of the latest fact with the same ``by`` whose time is not after ``time``, or is
    earlier if ``before``. They are NULL where there is none. NULL keys equal each other.

    Of facts with equal key and time, the one with the largest values counts. Both sides are merged
    in order of key and time, and the last fact is carried along. A key with very many rows is
    split into ranges, which hand their last fact on to the next.
    """
    key, now = F.struct(*by).alias("_key"), "_now"
    row_side, fact_side = (0, 1) if before else (1, 0)
    known = facts.select(key, F.col(fact_time).alias(now), F.lit(fact_side).alias("_side"), F.struct(*values).alias("_fact"))
    asked = rows.select(key, F.col(time).alias(now), F.lit(row_side).alias("_side"), F.struct(*rows.columns).alias("_row"))
    merged, _ = add_range_bucket(known.unionByName(asked, allowMissingColumns=True), ["_key", now, "_side"], target_rows)
    so_far = Window.partitionBy(BUCKET, "_key").orderBy(now, "_side", "_fact").rowsBetween(Window.unboundedPreceding, 0)
    carried = stage_table(merged.withColumn("_last", F.last("_fact", ignorenulls=True).over(so_far)))
    ends = carried.groupBy(BUCKET, "_key").agg(F.max_by("_last", F.struct(now, "_side", "_fact")).alias("_end"))
    earlier = Window.partitionBy("_key").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    handed = ends.select(BUCKET, "_key", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    found = F.coalesce("_last", "_before")
    return carried.where("_row is not null").join(handed, [BUCKET, "_key"]).select("_row.*", *(found[c].alias(c) for c in values))
