"""Numeric helpers that keep whole-stage codegen (no UDFs)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """True division as double; NULL instead of an error when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_up(value: Column, places: int) -> Column:
    """Round to ``places`` decimals with halves away from zero (``F.round`` semantics)."""
    return F.round(value.cast("double"), places)


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 x numerator / denominator, rounded; NULL when the denominator is 0."""
    return round_half_up(ratio(numerator, denominator) * 100.0, places)
