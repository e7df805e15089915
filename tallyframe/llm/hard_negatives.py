"""Hard negatives for contrastive training, by exact integer scores.

Vectors are scaled to whole numbers. Their inner products are computed in a residue number
system: components are reduced modulo several small primes, the residues' matrices are
multiplied in single precision, where every sum is exact, and the Chinese remainder theorem
gives the signed score back. There are as many primes as the largest possible score needs.

Anchors and rows are cut into blocks, and each pair of blocks is one task. It returns the few best
rows per anchor, from which a window takes those that count.
"""

from __future__ import annotations

from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage_table

PRIMES = (251, 241, 239, 233, 229, 227, 223)
SUMMED = (1 << 24) // (PRIMES[0] // 2) ** 2  # products of residues that single precision adds exactly
LARGEST = 1 << 46  # of a score; a place in a block is added to it below
SCALE = 256
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 8_192
TILE = 256  # anchors scored at once


def residue_products(one: np.ndarray, other: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """``one @ other.T`` of whole numbers, right if it lies within half the primes' product."""
    modulus, total = prod(primes), np.zeros((len(one), len(other)), np.int64)
    for prime in primes:
        half = prime // 2
        a, b = (((x + half) % prime - half).astype(np.float32) for x in (one, other))
        residue = np.zeros(total.shape, np.int64)
        for at in range(0, one.shape[1], SUMMED):
            residue += (a[:, at:at + SUMMED] @ b[:, at:at + SUMMED].T).astype(np.int64)
        rest = modulus // prime
        total += residue * pow(rest, -1, prime) % prime * rest
    total %= modulus
    return np.where(total > modulus // 2, total - modulus, total)


def needed_primes(largest: int) -> tuple[int, ...]:
    """The fewest primes that tell all scores from ``-largest`` to ``largest`` apart."""
    for count in range(1, len(PRIMES) + 1):
        if prod(PRIMES[:count]) > 2 * largest:
            return PRIMES[:count]
    raise ValueError("the vectors are too long for exact scores")


def whole_vectors(rows: DataFrame, scale: int = SCALE, id_column: str = "vec_id", vector_column: str = "embedding",
                  label: Column | str = "label") -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(scale * x)``, one row per id.

    Left out are rows without id or label, and those whose vector is null, empty or holds a null
    or non-finite component. Of rows that share an id, the one with the smallest label and vector
    stays.
    """
    label = F.col(label) if isinstance(label, str) else label
    kept = rows.select(F.col(id_column).cast("long").alias("vec_id"), label.cast("int").alias("label"),
                       F.col(vector_column).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    return (kept.where("vec_id is not null and label is not null and size(vector) > 0").where(sound)
            .groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


class _Blocks:
    """Rows and anchors in numbered blocks, and the tasks that hold one of each."""

    def __init__(self, items: DataFrame, anchor: Column, block_rows: int, block_anchors: int):
        self.items, self.anchors = items, items.where(anchor)
        rows, size, shortest, largest = items.agg(
            F.count("*"), F.max(F.size("vector")), F.min(F.size("vector")),
            F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()
        if rows and size != shortest:
            raise ValueError(f"vectors have {shortest} to {size} components; compare those of one length")
        if (largest or 0) > LARGEST:
            raise ValueError(f"scores may reach {largest:.3g}; scale the vectors down")
        self.primes = needed_primes(int(largest or 0))
        self.across = max(1, -(-rows // block_rows))
        self.down = max(1, -(-self.anchors.count() // block_anchors))

    def score(self, anchors: DataFrame, run, schema: str) -> DataFrame:
        """``run(anchors, rows)`` for each pair of blocks; ``anchors`` may have further columns."""
        own = {"anchor": (anchors, self.down, self.across), "row": (self.items, self.across, self.down)}
        sides = []
        for name, (table, parts, copies) in own.items():
            other = "row" if name == "anchor" else "anchor"
            table = table.select(*(F.col(c).alias(c) for c in table.columns))  # both sides stem from one table
            sides.append(table.withColumn(f"{name}_block", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                         .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
                         .groupBy("anchor_block", "row_block"))
        return sides[0].cogroup(sides[1]).applyInArrow(run, schema)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(table), -1).astype(np.int64)


def _ranked_scores(anchors: pa.Table, rows: pa.Table, primes: tuple[int, ...]):
    """Tiles of anchors: their places, and for each row a key that orders by score, then by
    smaller id. ``key // len(rows)`` is the score and ``-1 - key % len(rows)`` the row's place."""
    one, other = _matrix(anchors), _matrix(rows)
    for at in range(0, len(anchors), TILE):
        scores = residue_products(one[at:at + TILE], other, primes)
        yield np.arange(at, at + len(scores)), scores * len(rows) + np.arange(len(rows))[::-1]


def _numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy() for name in names]


def _positives(blocks: _Blocks, most: int) -> DataFrame:
    """The ``most`` best other rows with an anchor's label: ``anchor_id, positive_id, positive_score``."""
    primes = blocks.primes

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        (ids, labels), (names, kinds) = _numpy(rows, "vec_id", "label"), _numpy(anchors, "vec_id", "label")
        none, size = np.iinfo(np.int64).min, len(rows)
        found = [np.empty((0, 3), np.int64)]
        for at, keys in _ranked_scores(anchors, rows, primes) if size else ():
            keys = np.where((labels == kinds[at][:, None]) & (ids != names[at][:, None]), keys, none)
            best = np.partition(keys, size - min(most, size), axis=1)[:, -most:]
            i, j = np.nonzero(best != none)
            key = best[i, j]
            found.append(np.column_stack([names[at][i], ids[-1 - key % size], key // size]))
        found = np.concatenate(found)
        return pa.table([found[:, k].copy() for k in range(3)], ["anchor_id", "positive_id", "positive_score"])

    near = blocks.score(blocks.anchors, run, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).drop("place")


def hard_negatives(items: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), block_rows: int = BLOCK_ROWS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score lower.

    ``items`` is made by ``whole_vectors``; ``anchor`` picks the anchors among them. Positives are
    the other rows with the anchor's label, negatives those with another one. A negative counts if
    its score is between the two percentages of the positive's in ``window``; ties go to the smaller
    id. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Anchors without positives, and positives without negatives in the window, have no rows.

    All rows are compared with all anchors. Vectors of different lengths, or so long that a score
    may exceed 2^46, end the job with an error.
    """
    items = stage_table(items)
    blocks = _Blocks(items, anchor, block_rows, block_anchors)
    chosen = stage_table(_positives(blocks, positives))
    wanted = blocks.anchors.join(
        chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("pairs")), "vec_id")
    primes, (low, high) = blocks.primes, window
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        (ids, labels), (owners, kinds) = _numpy(rows, "vec_id", "label"), _numpy(anchors, "vec_id", "label")
        pairs, size, found = anchors.column("pairs"), len(rows), []
        for at, keys in _ranked_scores(anchors, rows, primes) if size else ():
            for k, row in zip(at.tolist(), keys):
                others = np.sort(row[labels != kinds[k]])
                for positive, score in (x.values() for x in pairs[k].as_py()):
                    # Keys of the lowest and highest score with low * positive <= 100 * score <= high * positive.
                    first = np.searchsorted(others, -(-low * score // 100) * size)
                    stop = np.searchsorted(others, (high * score // 100 + 1) * size)
                    found += [(owners[k], positive, ids[-1 - key % size], score, key // size)
                              for key in others[max(first, stop - negatives):stop].tolist()]
        return pa.table([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 5, names)

    near = blocks.score(wanted, run, ", ".join(f"{name} long" for name in names))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
