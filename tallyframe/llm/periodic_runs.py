"""Periodic runs of words: passages that repeat a few words, a line or a paragraph at once.

A run is a stretch of words that has a period (words that far apart are the same), is at least
two periods long, and can't be extended on either side. For each period, a grid as wide as the
period is laid over the text. Every run holds a grid point whose word recurs one period later;
from there, the longest common extensions to the right and to the left give the run.

Extensions are looked up. Only the suffixes at positions of a difference cover are sorted. Any
two positions reach two such suffixes after the same few words, which are compared one by one;
a range minimum over the sorted suffixes gives the rest.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12  # words in a run, at least
CYCLE = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo 31 occurs between two of these
CHUNK_WORDS = 1 << 19  # words of several texts that are searched at once
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class CommonExtensions:
    """How many values are the same from positions ``i`` and ``j`` on, within one group.

    ``groups`` numbers the group of each position. Each group must be followed by a value that
    occurs nowhere else, so that no extension leaves it.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.values = values
        first = np.zeros(CYCLE, np.int64)  # by the distance of two positions, where both meet the cover
        for a in COVER:
            for b in COVER:
                first[(b - a) % CYCLE] = a
        self.first = first
        places = np.arange(len(values))
        places = places[np.isin(places % CYCLE, COVER)]
        self.index = np.full(len(values) + 1, len(places))
        self.index[places] = np.arange(len(places))
        self.places = np.append(places, len(values))
        self._sort(groups)

    def _later(self, samples: np.ndarray, cycles: int) -> np.ndarray:
        """The sampled positions that lie ``cycles`` cycles after the given ones."""
        return self.index[np.minimum(self.places[samples] + cycles * CYCLE, len(self.values))]

    def _sort(self, groups: np.ndarray) -> None:
        samples = np.arange(len(self.places) - 1)
        padded = np.append(self.values, np.full(CYCLE, -1)).astype(np.int32)
        windows = np.lib.stride_tricks.sliding_window_view(padded, CYCLE)[self.places[:-1]]
        keyed = np.column_stack([groups[self.places[:-1]].astype(np.int32), windows])
        names = np.unique(keyed.view(np.dtype((np.void, keyed.shape[1] * 4))).ravel(), return_inverse=True)[1]
        levels = [np.append(names + 1, 0)]  # ranks by the first 1, 2, 4, ... cycles
        while levels[-1].max(initial=0) < len(samples):
            now = levels[-1]
            pairs = now[:-1] * (len(samples) + 1) + now[self._later(samples, 1 << len(levels) - 1)]
            levels.append(np.append(np.unique(pairs, return_inverse=True)[1] + 1, 0))
        self.rank = levels[-1][:-1] - 1
        order = np.argsort(self.rank)
        one, other = order[:-1], order[1:]
        shared = np.zeros(len(one), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            same = (levels[k][one] == levels[k][other]) & (levels[k][one] > 0)
            shared += same << k
            one = np.where(same, self._later(one, 1 << k), one)
            other = np.where(same, self._later(other, 1 << k), other)
        self.least = [shared]  # minima over 1, 2, 4, ... neighbours in the sorted order
        while 2 << len(self.least) - 1 <= len(shared):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The same, word by word and up to ``most`` words."""
        found = np.zeros(len(i), np.int64)
        left, step = np.flatnonzero(most > 0), 0
        while len(left):
            left = left[self.values[i[left] + step] == self.values[j[left] + step]]
            step += 1
            found[left] = step
            left = left[most[left] > step]
        return found

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        ahead = (self.first[(j - i) % CYCLE] - i) % CYCLE
        found = self._compare(i, j, ahead)
        on = np.flatnonzero(found == ahead)
        a, b = (self.rank[self.index[x[on] + ahead[on]]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        cycles = np.empty(len(on), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            cycles[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        found[on] += cycles * CYCLE
        found[on] += self._compare(i[on] + found[on], j[on] + found[on], np.full(len(on), CYCLE))
        return found


def _recurring(words: np.ndarray, sizes: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points that may lie in a run, and their periods.

    ``words`` holds one text after the other, longest first, with a separator before each and
    at the end. Words next to a grid point must recur as well: as many as the shortest run has.
    """
    ends = np.cumsum(sizes + 1)
    points, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for period in range(1, int(sizes[0]) // 2 + 1):
        texts = np.searchsorted(-sizes, -max(shortest, 2 * period), side="right")
        end, step = ends[texts - 1] if texts else 0, max(period, shortest - period)
        found = np.flatnonzero(words[1:end - period:step] == words[1 + period:end:step])
        if len(found):
            points.append(1 + found * step)
            periods.append(np.full(len(found), period))
    at, period = np.concatenate(points), np.concatenate(periods)
    least = (shortest + 1) // 2  # words in a row that recur in any run, at least
    in_row = np.ones(len(at), np.int64)
    for side in (1, -1):
        going = np.ones(len(at), bool)
        for k in range(side, side * least, side):
            near = np.clip(at + k, 0, len(words) - 1)
            going &= words[near] == words[np.clip(at + k + period, 0, len(words) - 1)]
            in_row += going
    return at[in_row >= least], period[in_row >= least]


def find_runs(texts: list[list[bytes]], shortest: int = SHORTEST) -> list[np.ndarray]:
    """Start, length and smallest period of each run in each text, ordered by start and period."""
    found = [np.empty((0, 3), np.int64) for _ in texts]
    sizes = np.array([len(words) for words in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= max(2, shortest)]
    if not len(order):
        return found
    number = defaultdict(count().__next__)
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts[k] for k in order)), np.int64, sizes[order].sum())
    starts = np.cumsum(sizes[order]) - sizes[order]
    marks = len(number) + np.arange(len(order) + 1)
    words = np.insert(words, np.append(starts, len(words)), marks)
    owner = np.append(np.repeat(np.arange(len(order)), sizes[order] + 1), len(order))

    at, period = _recurring(words, sizes[order], shortest)
    inside = owner[at] == owner[at + period]
    at, period = at[inside], period[inside]
    if not len(at):
        return found
    # Only texts with such points are indexed.
    chosen = np.zeros(len(order) + 1, bool)
    chosen[owner[at]] = chosen[-1] = True
    kept = chosen[owner]
    moved = np.cumsum(kept) - 1
    words, owner, at = np.append(words[kept], marks[-1] + 1), np.append(owner[kept], len(order) + 1), moved[at]
    last = len(words) - 1
    right = CommonExtensions(words, owner)(at, at + period)
    left = CommonExtensions(words[::-1], owner[::-1])(last - at - period + 1, last - at + 1)
    start, length = at - left, left + right + period
    enough = length >= np.maximum(shortest, 2 * period)
    start, length, period = start[enough], length[enough], period[enough]
    by_run = np.lexsort((period, length, start))  # of the periods of one run, the smallest counts
    start, length, period = start[by_run], length[by_run], period[by_run]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    by_start = np.lexsort((period, start))
    start, length, period = start[by_start], length[by_start], period[by_start]
    of = owner[start]
    begins = np.searchsorted(owner, of) + 1  # after the separator
    runs = np.column_stack([start - begins, length, period])
    texts_with_runs, cuts = np.unique(of, return_index=True)
    for k, part in zip(texts_with_runs, np.split(runs, cuts[1:])):
        found[order[k]] = part
    return found


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    if not len(runs):
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def _chunks(texts: pa.Array):
    """Lists of words of some texts at a time; bounds the memory, whatever the batch."""
    chunk, size = [], 0
    for text in texts:
        chunk.append((text.as_py() or "").encode().split())
        size += len(chunk[-1])
        if size > CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
    yield chunk


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  shortest: int = SHORTEST) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row.

    Words end at ASCII white space. ``runs`` lists the number of the first word, the length and
    the smallest period of each run of at least ``shortest`` words, by start and then period.
    ``collapsed`` holds the text's words, joined by single spaces, without those that a run
    repeats: of each run, the first period stays, unless another run drops it. A null or empty
    text has no runs and an empty ``collapsed``; repeated rows and null ids stay as they are.

    Texts are searched where they lie, whole, without a shuffle.
    """
    def run(batches):
        for batch in batches:
            at = 0
            for texts in _chunks(batch.column(1)):
                found = find_runs(texts, shortest)
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                every = np.concatenate([np.empty((0, 3), np.int64), *found])
                runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                    [pa.array(every[:, k].copy()) for k in range(3)], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([len(x) for x in texts], pa.int64()), runs,
                     pa.array(map(_collapse, texts, found), pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])
                at += len(texts)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the text
    without what they repeat. Of runs of equal length, the one that starts first counts."""
    longest = F.expr("""array_max(transform(runs, x -> struct(x.length as length, -x.start as start, -x.period as period)))""")
    lines = F.array_join(F.transform("runs", lambda x: F.format_string("%d,%d,%d\n", x.start, x.length, x.period)), "")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
