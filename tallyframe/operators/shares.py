"""Shares and participation rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import percent, ratio
from .scalars import row_values


def conditional_share(df: DataFrame, cond: Column, by: list[str] | tuple = (), distinct: str | None = None,
                      as_percent: bool = False, names: tuple[str, str, str] = ("matching", "total", "share"),
                      places: int = 2) -> DataFrame:
    """Matching count, total and their share, of rows or of distinct ``distinct`` values.

    The share is a fraction, or a percentage rounded to ``places`` with ``as_percent``;
    NULL when the total is 0.
    """
    if distinct is None:
        matching, total = F.count_if(cond), F.count("*")
    else:
        matching = F.count_distinct(F.when(cond, F.col(distinct)))
        total = F.count_distinct(F.col(distinct))
    grouped = df.groupBy(*by) if by else df
    out = grouped.agg(matching.alias(names[0]), total.alias(names[1]))
    share = percent(F.col(names[0]), F.col(names[1]), places) if as_percent else ratio(F.col(names[0]), F.col(names[1]))
    return out.withColumn(names[2], share)


def key_marker(facts: DataFrame, key: str, marker: str = "_has") -> DataFrame:
    """One row per distinct non-NULL ``key`` of ``facts`` with a TRUE marker column.

    The distinct is a partial aggregate, so a key repeated millions of times is reduced on
    the map side before the shuffle.
    """
    return facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.lit(True).alias(marker))


def participation_rate(entities: DataFrame, facts: DataFrame, key: str, by: list[str],
                       names: tuple[str, str, str] = ("participants", "population", "rate")) -> DataFrame:
    """Per ``by`` group of ``entities``: those with at least one fact row, all of them, and
    their ratio. ``entities`` has one row per ``key``. Facts of unknown entities are ignored."""
    marked = entities.join(key_marker(facts, key), key, "left")
    return marked.groupBy(*by).agg(
        F.count("_has").alias(names[0]), F.count("*").alias(names[1]),
    ).withColumn(names[2], ratio(F.col(names[0]), F.col(names[1])))


def share_of_total(df: DataFrame, col: str, out: str) -> DataFrame:
    """Each row's fraction of the column total, read as a scalar subquery."""
    total = row_values(df.agg(F.sum(col).alias("_total")))["_total"]
    return df.withColumn(out, ratio(F.col(col), total))


def per_entity_metrics(entities: DataFrame, facts: DataFrame, key: str, value: str, by: list[str] | tuple = (),
                       base: str = "active",
                       names: tuple[str, str, str] = ("entities", "facts_per_entity", "value_per_entity")
                       ) -> DataFrame:
    """Per ``by`` group of ``entities``: the entity count and the facts and summed
    ``value`` per entity.

    ``base="active"`` counts and divides by the entities with at least one fact (facts of
    unknown entities are ignored); ``base="all"`` by every entity of the group. Facts are
    reduced to one row per entity before the join, so a hot entity reaches it as one row.
    """
    if base not in ("active", "all"):
        raise ValueError("base is 'active' or 'all'")
    by = list(by)
    per_entity = facts.groupBy(key).agg(F.count("*").alias("_facts"), F.sum(value).alias("_value"))
    people = entities.select(key, *by)
    joined = per_entity.join(people, key) if base == "active" else people.join(per_entity, key, "left")
    out = joined.groupBy(*by).agg(F.count("*").alias("_n"), F.sum("_facts").alias("_facts"),
                                  F.sum("_value").alias("_value"))
    return out.select(*by, F.col("_n").alias(names[0]), ratio(F.col("_facts"), F.col("_n")).alias(names[1]),
                      ratio(F.col("_value"), F.col("_n")).alias(names[2]))
