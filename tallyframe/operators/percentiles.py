"""Exact percentiles that scale with the data.

Spark's ``percentile``/``percentile_disc`` aggregates keep every distinct value of a group
in one task's memory. Here values are first counted per (group, value) with a partial
aggregate, the counted values get their running rank from ``global_prefix`` (range-split,
so one huge group is spread over many tasks), and each wanted rank is then picked by the
one counted value that covers it. Results equal the textbook definitions:

* discrete: the value at rank ceil(p n) of the n non-NULL values, ascending;
* continuous: the value at position h = 1 + p (n - 1), interpolated linearly between the
  values at floor(h) and ceil(h).

Ranks are computed in decimal arithmetic so that, e.g., 0.1 x 30 is exactly 3.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage_table
from .ordering import global_prefix
from .scalars import with_row


def _dec(p: float) -> Column:
    return F.lit(Decimal(str(p))).cast("decimal(20,10)")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        return with_row(left, right)  # right is a single summary row
    renamed = right.select(*[F.col(k).alias(f"_g_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_g_{k}" for k in keys])


def exact_percentiles(df: DataFrame, value: str, ps: list[float], by: list[str] | tuple = (),
                      method: str = "disc", out: str = "value", weight: str | None = None,
                      counted: bool = False) -> DataFrame:
    """One row per (group, p) for groups with at least one non-NULL ``value``.

    ``weight`` names a column of row multiplicities, for input already counted per value.
    ``counted`` says the input already holds one row per (group, value), with its
    multiplicity in ``weight``, and is stored (checkpointed or written) by the caller.

    Columns: the ``by`` columns, ``p`` (double), ``n`` (non-NULL values of the group) and
    ``out``: the discrete percentile (same type as ``value``) or the interpolated one
    (double).
    """
    by = list(by)
    if counted:
        counted = df.where(F.col(value).isNotNull()).select(*by, value, F.col(weight).alias("_c"))
    else:
        mult = F.sum(F.col(weight)) if weight else F.count("*")
        counted = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(mult.alias("_c"))
        counted = stage_table(counted)  # read for the group sizes and for the ranking
    ranked, _ = global_prefix(counted, by + [value], weight="_c", stored=True)
    # Group sizes and the rows before each group come from a per-group summary (never
    # more rows than the counted values), so the ranked values are computed once and only
    # joined to that small table.
    groups = counted.groupBy(*by).agg(F.sum("_c").alias("_n"))
    if by:
        groups, _ = global_prefix(groups, by, weight="_n", out="_start")
    else:
        groups = groups.withColumn("_start", F.lit(0).cast("long"))
    j = _null_safe_join(ranked, groups, by)
    r0 = (F.col("_prefix") - F.col("_start")).cast("decimal(38,0)")
    r1 = r0 + F.col("_c")
    n = F.col("_n").cast("decimal(38,0)")

    def covers(rank: Column) -> Column:
        return (r0 < rank) & (rank <= r1)

    hits = []
    for p in ps:
        if method == "disc":
            t = F.ceil(_dec(p) * n)
            hits.append(F.when(covers(t), F.struct(F.lit(float(p)).alias("p"), F.lit("v").alias("role"))))
        else:
            h = F.lit(1) + _dec(p) * (n - F.lit(1))
            hits.append(F.when(covers(F.floor(h)), F.struct(F.lit(float(p)).alias("p"), F.lit("lo").alias("role"))))
            hits.append(F.when(covers(F.ceil(h)), F.struct(F.lit(float(p)).alias("p"), F.lit("hi").alias("role"))))
    exploded = j.select(*by, F.col(value).alias("_v"), "_n",
                        F.explode(F.array_compact(F.array(*hits))).alias("_hit"))
    exploded = exploded.select(*by, "_v", "_n", F.col("_hit.p").alias("p"), F.col("_hit.role").alias("role"))
    if method == "disc":
        return exploded.select(*by, "p", F.col("_n").alias("n"), F.col("_v").alias(out))
    picked = exploded.groupBy(*by, "p").agg(
        F.first("_n").alias("n"),
        F.max(F.when(F.col("role") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("role") == "hi", F.col("_v"))).alias("_hi"))
    h = F.lit(1) + F.col("p").cast("decimal(20,10)") * (F.col("n").cast("decimal(38,0)") - F.lit(1))
    frac = (h - F.floor(h)).cast("double")
    lo, hi = F.col("_lo").cast("double"), F.col("_hi").cast("double")
    return picked.select(*by, "p", "n", (lo + frac * (hi - lo)).alias(out))


def percentiles_wide(df: DataFrame, value: str, ps: list[float], by: list[str] | tuple = (),
                     method: str = "disc", names: list[str] | None = None, weight: str | None = None,
                     counted: bool = False) -> DataFrame:
    """The same percentiles pivoted to one row per group, one column per p."""
    by = list(by)
    long = exact_percentiles(df, value, ps, by, method, weight=weight, counted=counted)
    names = names or [f"p{p}" for p in ps]
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(name) for p, name in zip(ps, names)]
    return long.groupBy(*by).agg(*aggs)
