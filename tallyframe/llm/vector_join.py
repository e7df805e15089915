"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least ``threshold`` are at most a fixed distance apart. A grid
of that width over the leading principal axes puts vectors in a sequence, which is cut into
blocks. Pairs of intervals of the sequence are halved again and again; those whose bounding boxes
are further apart than the distance are skipped. Boxes bound more axes than the grid has, and the
vectors' length outside these. What remains is compared exactly.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage_table
from .components import connected_components, spanning_links

AXES = 16  # principal axes that bound the vectors
GRID_AXES = 8  # the first of them, which order the vectors
BLOCK_ROWS = 8192
LEAF_ROWS = 512  # rows compared by one matrix product
CHILDREN = 8  # intervals in the next longer one
PARTITION_BLOCKS = 1 << 10  # block numbers that a partition may use

log = logging.getLogger(__name__)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, count: int = AXES) -> np.ndarray:
    """The directions in which the unit vectors of column ``vector`` spread most, as columns."""
    def run(batches):
        total = 0
        for batch in batches:
            if len(batch):
                rows = _matrix(batch.column(0))
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.select("vector").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    if not sums:
        return np.zeros((1, 1))
    size = int(len(sums) ** 0.5)
    total = np.zeros(len(sums))
    for cell, value in sums:
        total[cell] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1][:, :count].copy()


def _place(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on the axes, then the length that is left outside them.

    Two vectors are at least as far apart as their places.
    """
    at = units @ axes
    return np.column_stack([at, np.sqrt(np.maximum(1 - (at**2).sum(axis=1), 0))])


def _cells(place: np.ndarray, reach: float) -> np.ndarray:
    return np.floor(place[:, :min(GRID_AXES, place.shape[1] - 1)] / reach).astype(np.int32)


def _in_grid_order(vectors: DataFrame, axes: np.ndarray, reach: float, rows: int, block_rows: int) -> DataFrame:
    """Adds ``place`` and ``block``; equal cells are ordered by hash,
    so that a crowded one is spread over blocks as well."""
    def place(batches):
        for batch in batches:
            at = _place(_matrix(batch.column("vector")) if len(batch) else np.empty((0, len(axes))), axes)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(kind))
                     for x, kind in ((at, pa.float64()), (_cells(at, reach), pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "place", "cell"])

    def number(batches):
        first, seen = TaskContext.get().partitionId() * PARTITION_BLOCKS, 0
        for batch in batches:
            block = first + (seen + np.arange(len(batch))) // block_rows
            seen += len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block)], [*batch.schema.names, "block"])

    base = "vec_id long, copies long, vector array<float>, place array<double>"
    order = ["cell", F.xxhash64("vec_id")]
    parts = -(-rows // (block_rows * 16)) or 1
    return stage_table(vectors.mapInArrow(place, base + ", cell array<int>").repartitionByRange(parts, *order)
                       .sortWithinPartitions(*order).drop("cell").mapInArrow(number, base + ", block long"))


def _near_blocks(placed: DataFrame, sides: int, reach: float) -> DataFrame:
    """Pairs of blocks that may hold linked vectors: ``one, other``, with ``one <= other``."""
    ends = [f(F.col("place")[k]) for k in range(sides) for f in (F.min, F.max)]
    levels = [stage_table(placed.groupBy("block").agg(F.array(*ends).alias("box")))]
    while levels[-1].agg(F.max("block")).first()[0]:
        above = F.floor(F.col("block") / CHILDREN).alias("above")
        ends = [f(F.col("box")[2 * k + (f is F.max)]) for k in range(sides) for f in (F.min, F.max)]
        levels.append(stage_table(levels[-1].groupBy(above).agg(F.array(*ends).alias("box")).withColumnRenamed("above", "block")))
    pairs = levels[-1].select(F.col("block").alias("one"), F.col("block").alias("other"))
    gap = sum((F.greatest(F.lit(0.0), F.col("a")[2 * k] - F.col("b")[2 * k + 1], F.col("b")[2 * k] - F.col("a")[2 * k + 1]) ** 2
               for k in range(sides)), F.lit(0.0))
    for level in levels[-2::-1]:
        below = level.select(F.floor(F.col("block") / CHILDREN).alias("above"), "block", "box")
        one = below.select(F.col("above").alias("one"), F.col("block").alias("i"), F.col("box").alias("a"))
        other = below.select(F.col("above").alias("other"), F.col("block").alias("j"), F.col("box").alias("b"))
        pairs = stage_table(pairs.join(one, "one").join(other, "other").where("i <= j").where(gap <= reach**2)
                            .select(F.col("i").alias("one"), F.col("j").alias("other")))
    return pairs


def join_intervals(vectors: np.ndarray, place: np.ndarray, split: int, same: bool, threshold: float, reach: float):
    """Linked rows between the first ``split`` and the rest, or within all of them if ``same``.

    Yields arrays of row numbers, each pair once.
    """
    whole = (0, len(vectors))
    todo = [(whole, whole)] if same else [((0, split), (split, len(vectors)))]
    while todo:
        (a, b), (c, d) = todo.pop()
        if a == b or c == d:
            continue
        if (a, b) != (c, d):
            apart = np.maximum(place[a:b].min(axis=0) - place[c:d].max(axis=0), place[c:d].min(axis=0) - place[a:b].max(axis=0))
            if (np.maximum(apart, 0) ** 2).sum() > reach**2:
                continue
        if max(b - a, d - c) <= LEAF_ROWS:
            i, j = np.nonzero(vectors[a:b] @ vectors[c:d].T >= threshold)
            i, j = i + a, j + c
            yield (i[i < j], j[i < j]) if (a, b) == (c, d) else (i, j)
        elif (a, b) == (c, d):
            m = (a + b) // 2
            todo += [((a, m), (a, m)), ((a, m), (m, b)), ((m, b), (m, b))]
        elif b - a >= d - c:
            m = (a + b) // 2
            todo += [((a, m), (c, d)), ((m, b), (c, d))]
        else:
            m = (c + d) // 2
            todo += [((a, b), (c, m)), ((a, b), (m, d))]


def _links(vectors: DataFrame, rows: int, threshold: float, block_rows: int) -> DataFrame:
    """Links among different vectors of one length: ``vec_id, linked, other``.

    ``linked`` adds up to the number of rows linked to ``vec_id``; ``other`` is in its group.
    """
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    axes = principal_axes(vectors)
    placed = _in_grid_order(vectors, axes, reach, rows, block_rows)
    pairs = _near_blocks(placed, axes.shape[1] + 1, reach)
    blocks = placed.select("block").distinct().count()
    log.info("%d of %d pairs of blocks are near enough to compare", pairs.count(), blocks * (blocks + 1) // 2)
    sides = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("block"))

    def compare(table: pa.Table) -> pa.Table:
        block = table.column("block").to_numpy()
        table = table.take(pa.array(np.argsort(block, kind="stable")))
        ids, copies = (table.column(name).to_numpy() for name in ("vec_id", "copies"))
        same = bool((block == block[0]).all())
        units = _matrix(table.column("vector"))
        place = _place(units, axes)
        order = np.lexsort((*_cells(place, reach).T[::-1], np.sort(block)))
        ids, copies, place, units = ids[order], copies[order], place[order], units[order]
        links, a, b = np.zeros(len(ids), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        for i, j in join_intervals(units, place, int((block == block.min()).sum()), same, threshold, reach):
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            few = spanning_links(ids[i], ids[j])
            a, b = np.concatenate([a, few[0]]), np.concatenate([b, few[1]])
            if len(a) > 1 << 20:
                a, b = spanning_links(a, b)
        a, b = spanning_links(a, b)
        linked = np.flatnonzero(links)
        return pa.table({"vec_id": np.concatenate([ids[linked], a]), "linked": np.concatenate([links[linked], 0 * a]),
                         "other": np.concatenate([ids[linked], b])})

    return stage_table(placed.drop("place").join(sides, "block").groupBy("one", "other").applyInArrow(
        compare, "vec_id long, linked long, other long"))


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.95, id_column: str = "vec_id",
                           vector_column: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, which must be over 0.

    Returns ``vec_id, n_links, component_id, kept`` for every row: the number of other rows linked
    directly, the smallest id reachable, and whether that is the row's own. Nothing links to a
    row without id, or to a vector that is null, zero, or holds null or non-finite components.
    Vectors are compared with those of the same length, one length after the other. Rows that
    share an id count as one vector when groups are formed. An empty table gives no rows.

    Equal vectors are joined once, with their number. Tasks return counts and a few links per
    vector, never all pairs.
    """
    rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<float>").alias("vector"))
    sound = (F.col("vec_id").isNotNull()
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
             & F.exists("vector", lambda x: x != 0))
    sound = F.coalesce(sound, F.lit(False))
    distinct = stage_table(rows.where(sound).groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                           .select("vec_id", "copies", "vector"))
    found = distinct.selectExpr("vec_id", "copies as linked", "vec_id as other").where("false")
    for size, count in distinct.groupBy(F.size("vector")).count().collect():
        if count > 1:
            found = found.union(_links(distinct.where(F.size("vector") == size), count, threshold, block_rows))
    groups = connected_components(found.select("vec_id", "other"))
    counts = found.groupBy("vec_id").agg(F.sum("linked").alias("linked"))
    known = stage_table(
        distinct.join(counts, "vec_id", "left").join(groups, distinct.vec_id == groups.node, "left")
        .select("vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id")))
    key = F.when(sound, F.col("vector"))
    return (rows.withColumn("vector", key).join(known, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
