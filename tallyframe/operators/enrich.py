"""Lookups and child counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(df: DataFrame, lookups: list[tuple[DataFrame, str | list[str]]]) -> DataFrame:
    """Left-join each lookup in turn, keeping unmatched rows and any fan-out.

    The join strategy is left to the optimiser: small lookups are broadcast when their
    measured size is under the broadcast threshold, others are shuffled.
    """
    for lookup, on in lookups:
        df = df.join(lookup, on, "left")
    return df


def attach_child_count(parent: DataFrame, child: DataFrame, keys: list[str], out: str,
                       fanout: bool = False) -> DataFrame:
    """Add ``out``: the child rows per key (0 if none). Children are counted before the
    join so the join sees one row per key.

    With ``fanout`` it is what a count over the join of both tables gives: a key that the parent
    has several times counts its children as often.
    """
    counts = child.groupBy(*keys).agg(F.count("*").alias(out))
    if fanout:
        repeats = parent.groupBy(*keys).agg(F.count("*").alias("_repeats"))
        counts = counts.join(repeats, keys).withColumn(out, F.col(out) * F.col("_repeats")).drop("_repeats")
    return parent.join(counts, keys, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)))
