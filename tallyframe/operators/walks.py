"""Random walks with restart over weighted networks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table

BLOCK_NODES = 256  # nodes along one side of a matrix block, on average
SETTLED = 1e-6  # relative growth of a share at which the walk counts as endless
BLOCK = "kind string, row long, col long, cells binary"


def _numbered(links: DataFrame, block_nodes: int) -> tuple[DataFrame, int]:
    """Every node with its ``block`` and its place ``at`` there, and the size of the largest block."""
    nodes = stage_table(links.select(F.col("from_node").alias("node")).distinct())
    blocks = -(-nodes.count() // block_nodes) or 1
    numbered = stage_table(nodes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks))).withColumn(
        "at", F.row_number().over(Window.partitionBy("block").orderBy("node")) - 1))
    return numbered, (numbered.agg(F.max("at")).first()[0] or 0) + 1


def _step_blocks(links: DataFrame, numbered: DataFrame, width: int, follow: float) -> DataFrame:
    """Blocks of the chances to step from one node to another, times ``follow``."""
    leaving = links.groupBy("from_node").agg(F.sum("weight").alias("leaving"))
    cells = links.join(leaving, "from_node") \
        .join(numbered.toDF("from_node", "row", "row_at"), "from_node").join(numbered.toDF("to_node", "col", "col_at"), "to_node") \
        .select("row", "col", (F.col("row_at") * width + F.col("col_at")).alias("cell"),
                (F.col("weight") / F.col("leaving") * follow).alias("chance"))

    def fill(table: pa.Table) -> pa.Table:
        block = np.zeros(width * width)
        block[table["cell"].to_numpy()] = table["chance"].to_numpy()
        return pa.table({"kind": ["step"], "row": table["row"][:1], "col": table["col"][:1], "cells": [block.tobytes()]})

    return stage_table(cells.groupBy("row", "col").applyInArrow(fill, BLOCK))


def _longer_walks(blocks: DataFrame, width: int) -> DataFrame:
    """Walks of up to twice as many steps.

    With n steps so far, blocks of kind "step" hold the chances after exactly n steps, and "visits" the
    sum of the chances after fewer. Products of one block are summed as they stream by, so a task holds one
    block at a time. ``growth`` is the largest relative change of a visit in the block.
    """
    left = blocks.where("kind = 'step'").select("row", F.col("col").alias("_inner"), F.col("cells").alias("a"))
    right = blocks.select("kind", F.col("row").alias("_inner"), "col", F.col("cells").alias("b"))
    before = blocks.where("kind = 'visits'").select("kind", "row", "col", F.lit(None).cast("binary").alias("a"), F.col("cells").alias("b"))
    key = ["kind", "row", "col"]
    parts = left.join(right, "_inner").select(*key, "a", "b").union(before).repartition(*key).sortWithinPartitions(*key)

    def add(batches):
        def done():
            visited = total > 0
            growth = float((1 - old[visited] / total[visited]).max(initial=0)) if now[0] == "visits" else 0.0
            return pa.RecordBatch.from_pylist([dict(zip(names, (*now, total.tobytes(), growth)))])

        names, now = [*key, "cells", "growth"], None
        for batch in batches:
            for *block, a, b in zip(*(column.to_pylist() for column in batch.columns)):
                if block != now:
                    if now:
                        yield done()
                    now, total, old = block, np.zeros((width, width)), np.zeros((width, width))
                b = np.frombuffer(b).reshape(width, width)
                if a is None:
                    old = b
                total += b if a is None else np.frombuffer(a).reshape(width, width) @ b
        if now:
            yield done()

    return stage_table(parts.mapInArrow(add, BLOCK + ", growth double"))


def walk_shares(links: DataFrame, follow: float = 0.85, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """The share of time that an endless walk from each node spends at every node it reaches.

    ``links`` has columns ``from_node``, ``to_node`` and ``weight`` (above 0), each pair once; every node
    needs a link that leaves it. Each step follows a link in proportion to weight with probability
    ``follow``, and otherwise returns to the start. Returns ``from_node, to_node, share``, the start
    itself included; no links give no rows.

    All starts are computed together by products of matrix blocks. Every product doubles the number
    of steps, so a few of them reach nodes at any distance.
    """
    numbered, width = _numbered(links, block_nodes)
    start = np.eye(width).tobytes()
    blocks = _step_blocks(links, numbered, width, follow).unionByName(numbered.select(
        F.lit("visits").alias("kind"), F.col("block").alias("row"), F.col("block").alias("col"), F.lit(start).alias("cells")).distinct())
    growth = 1.0
    while growth > SETTLED:
        longer = _longer_walks(blocks, width)
        growth = longer.agg(F.max("growth")).first()[0] or 0.0
        blocks = longer.drop("growth")

    def spread(batches):
        for batch in batches:
            for row, col, cells in zip(*(column.to_pylist() for column in batch.columns)):
                cells = np.frombuffer(cells)
                reached = np.flatnonzero(cells)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (np.full(len(reached), row), reached // width, np.full(len(reached), col), reached % width,
                                           cells[reached] * (1 - follow))], ["row", "row_at", "col", "col_at", "share"])

    shares = blocks.where("kind = 'visits'").select("row", "col", "cells").mapInArrow(
        spread, "row long, row_at long, col long, col_at long, share double")
    return shares.join(numbered.toDF("from_node", "row", "row_at"), ["row", "row_at"]).join(
        numbered.toDF("to_node", "col", "col_at"), ["col", "col_at"]).select("from_node", "to_node", "share")
