"""Shared pieces of the report pipelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive() -> Column:
    """Purchases that sold something: amount above 0 (NULL and refunds excluded)."""
    return F.col("amount") > 0


def race_names(players: DataFrame, races: DataFrame, inner: bool = False) -> DataFrame:
    """Players with the name of their race; NULL for a NULL or unknown race id unless
    ``inner`` keeps only players of known races."""
    named = players.join(races, "race_id", "inner" if inner else "left")
    return named
