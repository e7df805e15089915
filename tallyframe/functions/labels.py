"""Labelling numeric ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_ranges(value: Column, ranges: list[tuple[float, float | None, str]],
                 null_label: str | None = None) -> Column:
    """Label closed ranges ``lo <= value <= hi`` (``hi`` None is an open tail).

    The first matching range wins, a NULL value gets ``null_label``, and a value in no
    range gets NULL.
    """
    expr = None
    if null_label is not None:
        expr = F.when(value.isNull(), F.lit(null_label))
    for lo, hi, label in ranges:
        cond = value >= lo if hi is None else value.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
