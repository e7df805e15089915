"""Distributed ordering primitives.

A window with no partition (a global ``ORDER BY``) or a window partitioned by a key that
holds a third of the rows puts that work in one task. These primitives instead cut the
ordered key space into ranges of roughly equal row counts, work inside each range in
parallel, and stitch ranges together with small per-range summaries:

* ``add_range_bucket`` tags rows with the index of their key range. Spark's range partitioner
  samples the keys and assigns the ranges, whose numbers follow the key order; a hot key is
  itself split across ranges.
* ``global_prefix`` gives each row the exclusive running total of a weight in the global
  order (with weight 1, its 0-based position).
* ``key_scan`` gives each row its 1-based position within its key and the previous row's
  values, like ``row_number`` and ``lag`` over ``partitionBy(key)``, but balanced.

Range boundaries only affect balance; results are exact. The input is written once and read
from there for its size, the ranges and the result; any size takes the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table

ROWS_PER_BUCKET_CONF = "spark.tallyframe.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
BUCKET = "_bucket"


def rows_per_bucket(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))


def add_range_bucket(df: DataFrame, keys: list[str], target_rows: int | None = None,
                     stored: bool = False) -> tuple[DataFrame, int]:
    """Tag each row with ``_bucket``, the index of its range of ``keys`` (ascending, NULLs
    first), and return the frame with its row count.

    ``stored`` says that ``df`` comes from a written table, so that it isn't written again.
    A range has about ``target_rows`` rows. An explicit number of ranges keeps adaptive
    execution from merging them.
    """
    rows = df if stored else stage_table(df)
    n_rows = rows.count()
    ranges = -(-n_rows // (target_rows or rows_per_bucket(df))) or 1
    ranged = rows.repartitionByRange(ranges, *[F.col(k).asc_nulls_first() for k in keys])
    return ranged.withColumn(BUCKET, F.spark_partition_id()), n_rows


def global_prefix(df: DataFrame, order: list[str], weight: str | None = None,
                  out: str = "_prefix", target_rows: int | None = None, stored: bool = False) -> tuple[DataFrame, int]:
    """Add ``out``: the sum of ``weight`` (1 if None) over all rows strictly before this
    one in ascending ``order`` (NULLs first). Returns the frame and the input row count.

    Ties in ``order`` are broken arbitrarily, so callers pass a unique ordering.
    """
    ranged, n_rows = add_range_bucket(df, order, target_rows, stored)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    within = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    frame = ranged.withColumn("_w", w).withColumn("_in", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    frame = stage_table(frame)  # summed and joined back, so computed once
    # One row per range: its total and the total of all earlier ranges .
    totals = frame.groupBy(BUCKET).agg(F.sum("_w").alias("_bt"))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(BUCKET, F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_off"))
    result = frame.join(F.broadcast(offsets), BUCKET).withColumn(out, F.col("_off") + F.col("_in"))
    return result.drop("_w", "_in", "_off", BUCKET), n_rows


def key_scan(df: DataFrame, key: str, order: list[str], lag_cols: list[str],
             seq: str = "_seq", target_rows: int | None = None, keep_bucket: bool = False) -> DataFrame:
    """Per ``key`` in ascending ``order``: ``seq`` (1-based position) and ``_prev_<c>``
    (the previous row's ``c``, NULL for the key's first row) for each ``c`` in ``lag_cols``.

    ``key`` must not be NULL and ``order`` must be unique within a key.
    """
    ranged, _ = add_range_bucket(df, [key] + order, target_rows)
    w = Window.partitionBy(BUCKET, key).orderBy(*order)
    frame = ranged.withColumn("_rn", F.row_number().over(w))
    for c in lag_cols:
        frame = frame.withColumn(f"_lag_{c}", F.lag(c).over(w))
    frame = stage_table(frame)  # summarised and joined back, so computed once
    # One row per (range, key): rows and the last row's values. A key spans at most all
    # ranges, so the window over this summary stays small even for the hottest key.
    summary = frame.groupBy(BUCKET, key).agg(
        F.count("*").alias("_n"),
        F.max_by(F.struct(*[F.col(c) for c in lag_cols]), F.struct(*[F.col(o) for o in order])).alias("_last"))
    by_range = Window.partitionBy(key).orderBy(BUCKET)
    carry = summary.select(
        BUCKET, key,
        F.coalesce(F.sum("_n").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(by_range).alias("_carry"))
    out = frame.join(carry, [BUCKET, key]).withColumn(seq, F.col("_rn") + F.col("_before"))
    for c in lag_cols:
        out = out.withColumn(f"_prev_{c}", F.when(F.col("_rn") == 1, F.col("_carry")[c])
                             .otherwise(F.col(f"_lag_{c}")))
    out = out.drop("_rn", "_before", "_carry", *[f"_lag_{c}" for c in lag_cols])
    return out if keep_bucket else out.drop(BUCKET)


def key_running_max(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """Running maximum of ``value`` within ``key`` in ``order``, on a frame that carries
    ``_bucket`` from ``key_scan(..., keep_bucket=True)``."""
    w = Window.partitionBy(BUCKET, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    frame = df.withColumn("_local", F.max(value).over(w))
    summary = frame.groupBy(BUCKET, key).agg(F.max(value).alias("_m"))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(BUCKET, key, F.max("_m").over(earlier).alias("_carry"))
    result = frame.join(carry, [BUCKET, key]).withColumn(out, F.greatest("_local", "_carry"))
    return result.drop("_local", "_carry")
