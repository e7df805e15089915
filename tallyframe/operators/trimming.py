"""Outlier bounds from discrete percentiles, and trimming to them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .percentiles import exact_percentiles
from .scalars import with_row


@dataclass(frozen=True)
class Bound:
    """``name`` is the discrete ``p``-percentile of ``column``; rows must lie strictly
    below it (``upper``) or strictly above it."""
    name: str
    column: str
    p: float
    upper: bool = True
    dtype: str = "double"


def percentile_bounds(df: DataFrame, bounds: list[Bound]) -> DataFrame:
    """One row with one column per bound; NULL where the column has no values.

    All columns are ranked in one job: they are stacked into (column, value) pairs so a
    single distributed percentile pass serves every bound.
    """
    columns = sorted({b.column for b in bounds})
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_val")) for c in columns
    ])).alias("_s")).select("_s._col", "_s._val")
    ps = sorted({b.p for b in bounds})
    long = exact_percentiles(stacked, "_val", ps, by=["_col"], method="disc")
    return long.agg(*[
        F.max(F.when((F.col("_col") == b.column) & (F.col("p") == float(b.p)), F.col("value")))
        .cast(b.dtype).alias(b.name) for b in bounds
    ])


def inside_bounds(bounds: list[Bound]) -> Column:
    """Whether a row that carries the bounds' values lies strictly inside all of them. NULL values
    and bounds give NULL."""
    return reduce(and_, (F.col(b.column) < F.col(b.name) if b.upper else F.col(b.column) > F.col(b.name) for b in bounds))


def trim_outliers(df: DataFrame, limits: DataFrame, bounds: list[Bound]) -> DataFrame:
    """Rows strictly inside every bound. A NULL value or a NULL bound drops the row, and
    every row tied with a bound goes."""
    # ``limits`` is a single row, read once as a scalar subquery: a plain filter per task.
    return with_row(df, limits).where(inside_bounds(bounds)).select(*df.columns)
