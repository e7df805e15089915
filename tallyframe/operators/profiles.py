"""Numeric profiles: the summary statistics and exact percentiles of one column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir
from .percentiles import _null_safe_join, percentiles_wide
from .scalars import with_row


def _sum_type(dtype: T.DataType) -> T.DataType:
    # The result type of Spark's SUM over a column of this type.
    if isinstance(dtype, T.DecimalType):
        return T.DecimalType(min(38, dtype.precision + 10), dtype.scale)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    return T.DoubleType()


def _mean_type(dtype: T.DataType) -> T.DataType:
    # The result type of Spark's AVG over a column of this type.
    if isinstance(dtype, T.DecimalType):
        return T.DecimalType(min(38, dtype.precision + 4), min(38, dtype.scale + 4))
    return T.DoubleType()


def numeric_profile(df: DataFrame, col: str, by: list[str] | tuple = (), percentiles: list[float] | tuple = (0.5,),
                    method: str = "cont", names: list[str] | None = None) -> DataFrame:
    """Per ``by`` group (one row overall when ``by`` is empty): ``rows`` (all rows),
    ``count`` (non-NULL values), ``sum``, ``min``, ``max``, ``mean``, ``stddev`` (sample
    deviation, NULL below two values) and one column per percentile, named by ``names``
    or ``p<p>`` with ``_`` for the point (``p0_5`` for the median).

    The input is read once: rows are counted per (group, value) with a partial aggregate
    and the counts are written to the checkpoint folder. Everything else comes from that
    table, which never has more rows than the input and usually far fewer: the
    statistics as weighted sums, the deviation in two passes (squared distances from the
    group mean, which avoids the cancellation of a sum of squares), and the exact
    percentiles (``method`` ``"disc"`` or ``"cont"``) by ranking the counted values, so
    no group is held in one task.
    """
    by = list(by)
    dtype = df.schema[col].dataType
    v = F.col(col)
    counted = df.groupBy(*by, col).agg(F.count("*").alias("_c"))
    ensure_checkpoint_dir(df.sparkSession)
    counted = counted.checkpoint(eager=True)
    c = F.col("_c")
    present = F.when(v.isNotNull(), c)
    exact_sum = F.sum((v * c).cast(_sum_type(dtype))).cast(_sum_type(dtype))
    sums = counted.groupBy(*by).agg(
        F.coalesce(F.sum(c), F.lit(0)).alias("rows"), F.coalesce(F.sum(present), F.lit(0)).alias("count"), exact_sum.alias("sum"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    mean = F.try_divide(F.col("sum"), F.col("count")).cast(_mean_type(dtype))
    sums = sums.withColumn("mean", mean)
    centre = sums.select(*by, F.col("mean").cast("double").alias("_mean"))
    spread = _null_safe_join(counted, centre, by) if by else with_row(counted, centre)
    m2 = spread.groupBy(*by).agg(F.sum(present * (v.cast("double") - F.col("_mean")) ** 2).alias("_m2"))
    stddev: Column = F.when(F.col("count") >= 2, F.sqrt(F.col("_m2") / (F.col("count") - 1)))
    if by:
        stats = _null_safe_join(sums, m2, by)
    else:
        stats = with_row(sums, m2)
    stats = stats.withColumn("stddev", stddev).drop("_m2")
    if not percentiles:
        return stats
    names = list(names or [f"p{p}".replace(".", "_") for p in percentiles])
    wide = percentiles_wide(counted, col, list(percentiles), by, method, names, weight="_c", counted=True)
    if not by:
        return with_row(stats, wide)
    keyed = wide.select(*[F.col(k).alias(f"_k_{k}") for k in by], *names)
    cond = None
    for k in by:
        cond_k = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = cond_k if cond is None else cond & cond_k
    return stats.join(keyed, cond, "left").drop(*[f"_k_{k}" for k in by])
