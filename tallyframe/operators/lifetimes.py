"""Rows with a start date and a duration (NULL while still open), counted per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import add_whole_days, ratio


def open_close_by_month(df: DataFrame, start: str, duration: str, measures: dict[str, Column] | None = None
                        ) -> DataFrame:
    """Per month of the year in which some row opened: ``opened`` (rows starting that
    month), ``closed`` (rows ending that month, NULL if none) and, for each entry of
    ``measures``, its mean over the rows opened that month.

    A row ends on ``start`` plus the whole days of ``duration``. Rows are aggregated once
    by (open month, close month), a table of at most 12 x 13 rows, and both monthly views
    roll up from it.
    """
    measures = measures or {}
    end = add_whole_days(F.col(start), F.col(duration))
    sums = []
    for name, m in measures.items():
        sums += [F.sum(m).alias(f"_s_{name}"), F.count(m).alias(f"_n_{name}")]
    by_pair = df.groupBy(F.month(start).alias("_open"), F.month(end).alias("_close")).agg(
        F.count("*").alias("_rows"), *sums)
    opened = by_pair.groupBy(F.col("_open").alias("month")).agg(
        F.sum("_rows").alias("opened"),
        *[ratio(F.sum(f"_s_{name}"), F.sum(f"_n_{name}")).alias(name) for name in measures])
    closed = by_pair.where(F.col("_close").isNotNull()).groupBy(F.col("_close").alias("month")) \
        .agg(F.sum("_rows").alias("closed"))
    return opened.join(closed, "month", "left").select("month", "opened", "closed", *measures)
