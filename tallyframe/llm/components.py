"""Connected components of a graph held in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two columns of one orderable type, in any direction, repeats and self-links
    included; links with a null end count for nothing. Returns ``node, component``, one row
    per node that isn't itself the smallest of its component. An empty graph gives no rows.

    Each pass links every node's larger neighbours, then its smaller ones, to its smallest
    neighbour, until only stars are left; the number of passes grows with the logarithm of
    the longest path. Minima are partly computed before the shuffle. They are written before
    they are joined, so that Spark can split the rows of a node with very many links.
    """
    one, other = (F.col(f"`{name}`") for name in edges.columns)
    pairs = stage_table(
        edges.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("component"))
        .where(one.isNotNull() & other.isNotNull() & (one != other)).distinct())
    before = None
    while (now := _signature(pairs)) != before:
        before = now
        lowest = _lowest(pairs).withColumnsRenamed({"node": "component"})
        larger = stage_table(
            pairs.join(lowest, "component", "left")
            .select("node", F.coalesce("lowest", "component").alias("component")).distinct())
        lowest = _lowest(larger)
        moved = (larger.join(lowest, "node").where("component > lowest")
                 .select(F.col("component").alias("node"), F.col("lowest").alias("component")))
        pairs = stage_table(lowest.withColumnRenamed("lowest", "component").union(moved).distinct())
    return pairs


def _lowest(pairs: DataFrame) -> DataFrame:
    return stage_table(pairs.groupBy("node").agg(F.min("component").alias("lowest")))


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that connects what the links ``a[i]``-``b[i]`` connect.

    Returns each node that isn't the smallest of its group, and that smallest node.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        np.minimum.at(after, root[i], low)
        np.minimum.at(after, root[j], low)
        after = after[after]
        if np.array_equal(after, root):
            break
        root = after
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]
