"""Near-duplicate documents by SimHash fingerprints, found through Golay codewords.

A fingerprint of 64 bits is cut into three segments of at most 23 bits. The binary Golay
code covers all 23-bit words: each lies within three bits of exactly one codeword, and those
at exactly three bits have five more codewords at four. Two words that differ in at most two
bits always share one of these codewords.

Of four differing bits, the two least affected segments have at most two. Either one of them is
equal and the other differs in up to two bits: then the first and a codeword of the second are a
common key. Or both differ in one bit: then a half of each is equal, and both halves with a
codeword of the third segment, which differs in up to two bits as well, are one. All keys have
32 bits or more, so that unrelated fingerprints seldom meet. The true distance is checked afterwards.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stage_table
from .components import connected_components, spanning_links
from .key_marks import KeyMarks

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
MOST_BITS = 4
GROUP_ROWS = 1024  # fingerprints of one key that a task compares at once, about
PAIRS_HELD = 1 << 20


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of the text's word shingles, as an unsigned number.

    A-Z are lower-cased and words end at ASCII white space. A bit is 1 if more than half of
    the shingles' XXH64 hashes have it. A text with fewer than ``width`` words is one shingle;
    one without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < width:
        words, width = [b" ".join(words)], 1
    shingles = zip(*(islice(words, i, None) for i in range(width)))
    ones, total = np.zeros(64, np.int64), 0
    while part := [xxhash.xxh64_intdigest(b" ".join(x), 42) for x in islice(shingles, 8192)]:
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 width: int = 4) -> DataFrame:
    """``doc_id, simhash`` for every row; the 64 bits are held in a signed long."""
    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(x.as_py(), width) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "simhash"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(
        run, "doc_id long, simhash long")


def simhash(width: int = 4):
    """Column function: the fingerprint of each text, its 64 bits held in a signed long."""
    @F.arrow_udf(T.LongType())
    def values(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(x.as_py(), width) for x in texts], np.uint64).view(np.int64))

    return values


@cache
def _parity() -> np.ndarray:
    """The 11 check bits of each 12-bit message."""
    rest = np.arange(1 << 12) << 11
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


@cache
def _errors() -> np.ndarray:
    """By the check bits' difference, the bit errors that lead to nearby codewords; -1 pads."""
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            word = sum(1 << p for p in places)
            found[_parity()[word >> 11] ^ (word & 0x7FF)].append(word)
    return np.array([x + [-1] * (6 - len(x)) for x in found])


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Up to six messages (12 bits) of codewords near each 23-bit word; -1 pads a row."""
    errors = _errors()[_parity()[words >> 11] ^ (words & 0x7FF)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of the fingerprints: positions in ``values``, and the keys there.

    Fingerprints within four bits of each other share a key.
    """
    segments = [((values >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    halves = [(x & 0x3FF, x >> 10) for x in segments]
    rows, keys, kind = [], [], 0
    for third, word in enumerate(segments):
        near = codeword_indices(word)
        row, k = np.nonzero(near >= 0)
        i, j = (x for x in range(len(SEGMENTS)) if x != third)
        exact = [segments[i], segments[j], *(a << 12 | b for a in halves[i] for b in halves[j])]
        for part in exact:
            rows.append(row)
            keys.append(kind << 40 | part[row] << 12 | near[row, k])
            kind += 1
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(distinct: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                part = values[at:at + 4096]
                rows, keys = golay_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["key", "simhash"])

    return distinct.select("simhash").mapInArrow(run, "key long, simhash long")


def _links(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` of each other in a group."""
    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            values, ends = lists.flatten().to_numpy(zero_copy_only=False), np.asarray(lists.offsets)
            ends = np.repeat(ends[1:] - ends[0], np.diff(ends))
            a, b = np.empty(0, np.int64), np.empty(0, np.int64)
            left, step = np.arange(len(values)), 1
            while len(left := left[left + step < ends[left]]):
                for at in range(0, len(left), PAIRS_HELD):
                    x = left[at:at + PAIRS_HELD]
                    x = x[np.bitwise_count((values[x] ^ values[x + step]).view(np.uint64)) <= max_bits]
                    a, b = np.concatenate([a, values[x]]), np.concatenate([b, values[x + step]])
                    if len(a) > PAIRS_HELD:
                        a, b = spanning_links(a, b)
                step += 1
            a, b = spanning_links(a, b)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["node", "component"])

    return groups.select("members").mapInArrow(run, "node long, component long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id, fingerprint, component_id`` for every row: 16 hex digits, and the
    smallest id of the group. Null and empty texts have fingerprint 0 and link like any other.
    A row without id stays, and is grouped by its text; repeated rows stay as they are. An
    empty table gives no rows.

    Copies meet in one row per distinct fingerprint before any search. Keys are shuffled once,
    and those of one fingerprint alone go. The rows of a frequent key, which Spark counts in a
    sorted run that can spill, are dealt into groups so that each pair of them still meets in
    one group. Each task returns a few links per fingerprint instead of all pairs.
    """
    rows, named = _grouped(docs, id_column, text_column, width, max_bits)
    return rows.join(named, "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, id_column: str, text_column: str, width: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, simhash`` of every row, and ``simhash, component_id, first`` of every fingerprint:
    the smallest id of its group, and whether this is the fingerprint of the row that has it."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be between 0 and {MOST_BITS}")
    rows = stage_table(fingerprints(docs, id_column, text_column, width))
    distinct = stage_table(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    same_key = Window.partitionBy("key")
    shared = _keyed(distinct).select(
        "key", "simhash", F.min("simhash").over(same_key).alias("lowest"),
        F.max("simhash").over(same_key).alias("highest"), F.count("*").over(same_key).alias("rows"),
    ).where("lowest != highest").withColumn("parts", F.ceil(F.col("rows") / GROUP_ROWS).cast("int"))
    own = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    dealt = shared.withColumn("own", own).withColumn(
        "other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
            F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own")))))
    dealt = dealt.select("key", "simhash", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    groups = (dealt.repartition("key", "low", "high").groupBy("key", "low", "high").agg(F.collect_list("simhash").alias("members")))
    roots = connected_components(_links(groups, max_bits))
    known = stage_table(distinct.join(roots, distinct.simhash == roots.node, "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("root")))
    first = F.min(F.when(F.col("first_id").isNotNull(), F.struct("first_id", "simhash"))).alias("first")
    smallest = stage_table(known.groupBy("root").agg(first))
    return rows, stage_table(known.join(smallest, "root").select(
        "simhash", F.col("first.first_id").alias("component_id"), F.coalesce(F.col("first.simhash") == F.col("simhash"), F.lit(False)).alias("first")))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 4,
                            max_bits: int = 4) -> DataFrame:
    """One row of each group of near-duplicates: one with the group's smallest id.

    Rows are told apart by id and text, so different texts that share an id both stay. Of repeated
    rows, one stays; rows without id all stay. Null and empty texts are near-duplicates of each
    other. An empty table gives no rows. All columns are kept.

    Most rows stay where they are: only those whose id may belong to a row that goes are shuffled.
    """
    rows, named = _grouped(docs, id_column, text_column, width, max_bits)
    judged = stage_table(rows.where("doc_id is not null").join(named, "simhash").select(
        "doc_id", "simhash", (F.col("first") & (F.col("doc_id") == F.col("component_id"))).alias("stays")))
    doubtful = judged.groupBy("doc_id").agg(F.count("*").alias("rows"), F.every("stays").alias("stay")).where("rows > 1 or not stay")
    marks = KeyMarks(doubtful, "doc_id")
    tagged = marks.tag(docs, F.col(id_column).cast("long"), "_doubtful")
    certain = tagged.where("not _doubtful").select(docs.columns)
    stay = marks.tag(judged.where("stays"), F.col("doc_id"), "_doubtful").where("_doubtful").select(
        F.col("doc_id").alias("_id"), F.col("simhash").alias("_simhash"))
    again = simhash(width).asNondeterministic()  # else the join's null check runs it on every row, before the filter
    known = tagged.where("_doubtful").withColumns({"_id": F.col(id_column).cast("long"), "_simhash": again(text_column)})
    return certain.union(known.join(stay, ["_id", "_simhash"], "left_semi").dropDuplicates(["_id", "_simhash"]).select(docs.columns))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate ``documents``: four-word shingles, four bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
