"""Pack documents into as few fixed-length token sequences as possible.

Documents are tokenised and cut into pieces no longer than a sequence. Each partition packs
its pieces by best-fit decreasing. Dual feasible functions give a lower bound of the number
of sequences that its pieces need, which certifies a partition that has no more. Partitions above
their bound exchange the pieces of all sequences with gaps and pack those again; certified ones only
add their emptiest sequence, as those of several partitions may fit into fewer.
"""

from __future__ import annotations

import os
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage_table
from .bpe import read_ranks

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
PARTITION_PIECES = 100_000  # pieces that one task packs, about
IDLE_EXCHANGES = 3  # exchanges in a row that save nothing before the packing is left as it is
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(path: str, ranks: tuple) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=dict(ranks), special_tokens={})


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of each document, ended by ``end_token`` and cut into pieces.

    Returns ``doc_id, piece, start, length, token_ids``. Only documents longer than
    ``capacity`` are cut; all their pieces but the first are full. ``token_ids`` holds
    little-endian unsigned 32-bit numbers. A null or empty text is the end token alone.
    """
    ranks = tuple(read_ranks(rank_file).items())
    names = ["doc_id", "piece", "start", "length", "token_ids"]

    def run(batches):
        encode = _encoding(rank_file, ranks).encode_ordinary
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                rows = [(k, *piece) for k, text in enumerate(part.column(1))
                        for piece in _cut(np.array([*encode(text.as_py() or ""), end_token], "<u4"), capacity)]
                owner, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), *(pa.array(x, pa.int64()) for x in columns[:3]),
                     pa.array(columns[3], pa.binary())], names)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(
        run, "doc_id long, piece long, start long, length long, token_ids binary")


def _cut(ids: np.ndarray, capacity: int):
    first = len(ids) % capacity or capacity
    starts = [0, *range(first, len(ids), capacity)]
    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
        yield piece, start, stop - start, ids[start:stop].tobytes()


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """No packing of ``counts[length]`` pieces of each length has fewer sequences than this.

    It is the best bound of two families of dual feasible functions: one drops short pieces
    and counts those that leave no room for anything else as full, the other rounds lengths
    to multiples of ``capacity / k``.
    """
    if not counts:
        return 0
    size, count = (np.array(x, np.int64) for x in zip(*counts.items()))
    best = -(-int(size @ count) // capacity)
    for least in range(1, capacity // 2 + 1):
        worth = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        best = max(best, -(-int(worth @ count) // capacity))
    for k in range(1, 41):
        parts, rest = np.divmod((k + 1) * size, capacity)
        worth = np.where(rest == 0, k * size, parts * capacity)
        best = max(best, -(-int(worth @ count) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Longest first, each piece goes where it leaves the least room.

    Returns each piece's sequence and its offset there, and the room left in each sequence.
    ``open_at`` has a bit for every amount of room that some sequence has.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_at, room = 0, []
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for at, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = open_at >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[left].pop()
            if not by_room[left]:
                open_at ^= 1 << left
        else:
            left, chosen = capacity, len(room)
            room.append(capacity)
        sequence[at], offset[at] = chosen, capacity - left
        room[chosen] = left = left - length
        if left:
            by_room[left].append(chosen)
            open_at |= 1 << left
    return sequence, offset, room


def open_sequences(lengths: np.ndarray, room: np.ndarray, capacity: int) -> np.ndarray:
    """Which sequences of a partition give their pieces away, by the room left in each: all with gaps,
    or only the emptiest if the partition has no more sequences than its pieces need."""
    if len(room) > lower_bound(dict(zip(*np.unique(lengths, return_counts=True))), capacity):
        return room > 0
    return (room > 0) & (np.arange(len(room)) == room.argmax())


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_column: str = "length",
         partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row; columns of these names are replaced.

    Sequences hold at most ``capacity`` tokens, without holes. Lengths must be between 1 and
    ``capacity``; another length, or null, fails the job. Equal rows are packed one by one. An
    empty table gives no rows. Select narrow columns first: rows move through a shuffle.
    """
    items = stage_table(pieces.drop("sequence_id", "offset"))
    columns = items.columns
    counts = {row[0]: row[1] for row in items.groupBy(length_column).count().collect()}
    if wrong := [x for x in counts if x is None or not 1 <= x <= capacity]:
        raise ValueError(f"lengths must be between 1 and {capacity}, not {wrong[:3]}")
    bound = lower_bound(counts, capacity)
    schema = items.selectExpr("*", "0L as sequence_id", "0L as offset", "true as _loose").schema

    def packed(rows: DataFrame, parts: int, turn: int) -> tuple[DataFrame, int, int, int]:
        """The packed rows, their sequences, those that stay as they are, and the pieces of the others."""
        first = turn << 52

        def run(table: pa.Table) -> pa.Table:
            part = table.column("_part")[0].as_py()
            lengths = table.column(length_column).to_numpy().astype(np.int64)
            sequence, offset, room = best_fit_decreasing(lengths, capacity)
            loose = open_sequences(lengths, np.array(room), capacity)
            return (table.select(columns).append_column("sequence_id", pa.array(first + (part << 28) + sequence))
                    .append_column("offset", pa.array(offset)).append_column("_loose", pa.array(loose[sequence])))

        part = F.pmod(F.xxhash64(F.lit(turn), *columns, F.monotonically_increasing_id()), F.lit(parts))
        result = stage_table(rows.select(*columns, part.alias("_part")).groupBy("_part").applyInArrow(run, schema))
        return result, *result.selectExpr("count_if(`offset` = 0)", "count_if(`offset` = 0 and not _loose)", "count_if(_loose)").first()

    parts = -(-sum(counts.values()) // partition_pieces) or 1
    latest, used, kept, moving = packed(items, parts, 0)
    settled, closed, turn, idle = [], 0, 0, 0
    while parts > 1 and moving and closed + used > bound and idle < IDLE_EXCHANGES:
        turn, parts = turn + 1, -(-moving // partition_pieces)  # a single partition has no other to exchange with
        tried = packed(latest.where("_loose"), parts, turn)
        saved = used - kept - tried[1]
        idle = 0 if saved > 0 else idle + 1
        if saved >= 0:
            settled.append(latest.where("not _loose"))
            closed += kept
            latest, used, kept, moving = tried
    return reduce(DataFrame.union, settled, latest).drop("_loose")


def pack_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Where each piece of each document lies: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. The checksum is that of the piece's ``token_ids``."""
    pieces = token_pieces(docs, rank_file).select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(pieces)


def pack_documents_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all ``documents``; ``tokenizers`` is the folder of the rank file, by default the
    one named by the environment variable TOKENIZER_DIR."""
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), rank_file)
