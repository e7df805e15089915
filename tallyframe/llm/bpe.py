"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split by the vocabulary's pattern. A minimal perfect hash finds the pieces that are
tokens as a whole. The others are merged from their bytes: a linked list holds the parts, a
heap gives the pair with the lowest rank, leftmost first.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# White space as Unicode's property White_Space defines it.
SPACE = "\t-\r \x85\xa0  -     　"
# In texts of these characters alone, the classes of ``re`` mean what the vocabulary's do, and
# are faster. Left out: separators that ``re`` takes for white space, and ², ³, ¹, ¼, ½ and ¾.
UNUSUAL = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]")
PLAIN_PATTERN = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
MEMO_PIECES = 1 << 19  # pieces that a Python worker remembers, and as many older ones


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a line holds a token in Base64 and its id.

    The driver reads the file and sends the vocabulary along with the tasks.
    """
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _characters(kind: str) -> str:
    """The characters that ``kind`` matches in the vocabulary's library, as ranges of a pattern.

    Its version of Unicode is newer than Python's, so the library itself is asked.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    as_bytes = tiktoken.Encoding("bytes", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    found = np.frombuffer(bytes(as_bytes.encode_ordinary(every)).decode().encode("utf-32-le"), "<u4")
    runs = np.split(found, np.flatnonzero(np.diff(found) != 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


@cache
def split_pattern() -> re.Pattern:
    """English contractions, then runs of letters, of numbers and of other characters, each
    with a leading space if there is one, then white space."""
    letter, number = _characters(r"\p{L}"), _characters(r"\p{N}")
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+"
                      f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class PerfectHash:
    """Minimal perfect hash from tokens to ids: as many slots as tokens, no collisions.

    Tokens fall into buckets. Each bucket has a seed that sends its tokens to slots of their
    own; a bucket of one token names its slot. The slot's token is compared with the one
    looked up, so unknown byte strings give None.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = len(ranks)
        self.tokens: list[bytes | None] = [None] * self.size
        self.ids = [0] * self.size
        self.seeds = [0] * (self.size // 3 + 1)
        buckets: list[list[bytes]] = [[] for _ in self.seeds]
        for token in ranks:
            buckets[xxhash.xxh64_intdigest(token) % len(buckets)].append(token)
        free = None
        for at in sorted(range(len(buckets)), key=lambda i: -len(buckets[i])):
            if len(buckets[at]) > 1:
                seed, slots = self._seed(buckets[at])
            elif buckets[at]:
                free = free or iter([i for i, x in enumerate(self.tokens) if x is None])
                slots = [next(free)]
                seed = -1 - slots[0]
            else:
                break
            self.seeds[at] = seed
            for slot, token in zip(slots, buckets[at]):
                self.tokens[slot], self.ids[slot] = token, ranks[token]

    def _seed(self, bucket: list[bytes]) -> tuple[int, list[int]]:
        seed = 0
        while True:
            seed += 1
            slots = [xxhash.xxh64_intdigest(token, seed) % self.size for token in bucket]
            if len(set(slots)) == len(slots) and all(self.tokens[slot] is None for slot in slots):
                return seed, slots

    def get(self, token: bytes) -> int | None:
        if not self.size:
            return None
        seed = self.seeds[xxhash.xxh64_intdigest(token) % len(self.seeds)]
        slot = -1 - seed if seed < 0 else xxhash.xxh64_intdigest(token, seed) % self.size
        return self.ids[slot] if self.tokens[slot] == token else None


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece that isn't a token as a whole."""
    size = len(piece)
    end = list(range(1, size + 1))  # where the part that starts here ends; 0: merged away
    start = list(range(-1, size))  # where the part before the one that starts here starts
    rank = ranks.get
    heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank(piece[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or middle >= size or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle] = stop, 0
        if stop < size:
            start[stop] = i
            if (r := rank(piece[i:end[stop]])) is not None:
                heappush(heap, (r, i, end[stop]))
        if i and (r := rank(piece[start[i]:stop])) is not None:
            heappush(heap, (r, start[i], stop))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class Encoder(dict):
    """Turns a text into ids; remembers the packed ids of the pieces seen last."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.whole, self.older = ranks, PerfectHash(ranks), {}

    def __missing__(self, piece: str) -> bytes:
        if (packed := self.older.get(piece)) is None:
            token = piece.encode()
            known = self.whole.get(token)
            ids = merge_bytes(token, self.ranks) if known is None else [known]
            packed = array("i", ids).tobytes()
        self[piece] = packed
        return packed

    def __call__(self, text: str) -> np.ndarray:
        if len(self) > MEMO_PIECES:
            self.older = dict(self)
            self.clear()
        pattern = split_pattern() if UNUSUAL.search(text) else PLAIN_PATTERN
        return np.frombuffer(b"".join(map(self.__getitem__, pattern.findall(text))), np.int32)


@cache
def _encoder(packed: bytes) -> Encoder:
    return Encoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, packed.splitlines())})


def encode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """``doc_id, token_ids`` for every row; a null or empty text has an empty list.

    All 256 single bytes must be tokens, so that any text can be encoded. Ids are those of
    the rank file; strings that look like special tokens are ordinary text.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    packed = b"\n".join(base64.b64encode(token) + b" %d" % rank for token, rank in ranks.items())

    def run(batches):
        encoder = _encoder(packed)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder(text.as_py() or "") for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "token_ids"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(
        run, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for, to every row; null ids give null.

    An id outside the vocabulary fails the job.
    """
    by_id = {rank: token for token, rank in ranks.items()}
    schema = tokens.withColumn("decoded", F.lit(b""))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [None if ids is None else b"".join(map(by_id.__getitem__, ids))
                         for ids in (x.values and x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else None
                                     for x in part.column(ids_column))]
                columns = {name: part.column(name) for name in part.schema.names if name != "decoded"}
                yield pa.RecordBatch.from_pydict(columns | {"decoded": pa.array(texts, pa.binary())})

    return tokens.mapInArrow(run, schema.schema)


def round_trip_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``: number of ids, and digests of ids and bytes.

    ``tokenizers`` is the folder that holds the rank file; by default the one named by the
    environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
    return decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
