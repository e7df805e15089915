"""Equal-count tiers over a global order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import global_prefix


def tier_of_position(pos: Column, n_rows: Column | int, n_tiers: int) -> Column:
    """Tier (1-based) of 0-based position ``pos`` among ``n_rows`` rows cut into ``n_tiers``
    tiers of sizes differing by at most one, earlier tiers taking the remainder (the
    ``ntile`` rule)."""
    n = F.lit(n_rows) if isinstance(n_rows, int) else n_rows
    q = F.floor(n / n_tiers).cast("long")
    r = (n - q * n_tiers).cast("long")
    big = r * (q + 1)
    first = F.floor(pos / (q + 1)).cast("long") + 1
    rest = r + F.floor((pos - big) / F.greatest(q, F.lit(1))).cast("long") + 1
    return F.when(pos < big, first).otherwise(rest).cast("int")


def quantile_tiers(df: DataFrame, order: list[str], n_tiers: int, out: str = "tier",
                   target_rows: int | None = None) -> DataFrame:
    """Add ``out``: the equal-count tier of each row in ascending ``order`` (NULLs first).

    ``order`` must be unique (end it with a key) so that the cut is deterministic.
    """
    ranked, n_rows = global_prefix(df, order, out="_pos", target_rows=target_rows)
    return ranked.withColumn(out, tier_of_position(F.col("_pos"), n_rows, n_tiers)).drop("_pos")
