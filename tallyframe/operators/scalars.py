"""Values of a one-row frame used as constants of another frame.

Grand totals, means and percentile bounds are single rows. Referencing them through one
scalar subquery keeps the plan lazy and join-free: Spark runs the subquery once, sends
the row to every task and evaluates the outer frame in its own stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_values(one_row: DataFrame) -> dict[str, Column]:
    """Each column of ``one_row`` (a frame of exactly one row, such as a global
    aggregate) as an expression usable in any other frame."""
    packed = one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("_row")).scalar()
    return {c: packed.getField(c) for c in one_row.columns}


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of the one-row frame ``one_row`` added to every row."""
    return df.withColumns(row_values(one_row))
