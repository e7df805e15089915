"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file holds the documents of one partition. Their ids lie one after the other in blocks of about
``BLOCK_IDS``. An index at the end lists where each document and each block starts, so that any
range of ids can be read without the rest:

    blocks        ids of ``bits`` bits, lowest bit first; each block ends at a whole byte
    index         little-endian 64-bit numbers: document ids, the ids before each document and in
                  total, the ids before each block and in total, the blocks' byte offsets and end
    tail          32-bit numbers: documents, those without an id (they come first), blocks, bits;
                  then ``MAGIC``

Tasks name their files at random. The manifest, which Spark writes last, lists the files of the
tasks that succeeded; those of lost or repeated tasks are never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import output_root
from .packing import token_pieces

MAGIC = b"idbits01"
TAIL = struct.Struct("<IIII8s")
BLOCK_IDS = 1 << 16
FILE_DOCUMENTS = 1 << 14  # documents in a file, about
END_TOKEN = 2
WHOLE = 1 << 62  # longer than any document
VOCABULARY = 50_257


def bits_per_id(vocabulary: int) -> int:
    """The fewest bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Eight ids fill ``bits`` bytes, so all first ids of eight are placed at once, then all second
    ones, and so on."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} needs more than {bits} bits")
    eights = np.zeros(-(-len(ids) // 8) * 8, np.uint64)
    eights[:len(ids)] = ids
    eights = eights.reshape(-1, 8)
    packed = np.zeros((len(eights), bits + 8), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        moved = (eights[:, k] << np.uint64(shift)).astype("<u8").view(np.uint8).reshape(-1, 8)
        packed[:, byte:byte + 5] |= moved[:, :5]
    return packed[:, :bits].tobytes()[:-(-len(ids) * bits // 8)]


def unpack_bits(data: bytes, count: int, bits: int, skip: int = 0) -> np.ndarray:
    """``count`` ids, after the first ``skip`` of the data."""
    eights = -(-(skip + count) // 8)
    packed = np.zeros(eights * bits, np.uint8)
    given = np.frombuffer(data, np.uint8)[:len(packed)]
    packed[:len(given)] = given
    packed, ids = packed.reshape(-1, bits), np.empty((eights, 8), np.uint32)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(eights, np.uint64)
        for n in range(-(-(shift + bits) // 8)):
            value |= packed[:, byte + n].astype(np.uint64) << np.uint64(8 * n)
        ids[:, k] = value >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return ids.ravel()[skip:skip + count]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))


class TokenFile:
    """Reads parts of a file; ``path`` may be local or name any file system that pyarrow knows."""

    def __init__(self, path: str):
        system, path = _open(path)
        self.file = system.open_input_file(path)
        size = self.file.size()
        self.documents, self.nameless, self.blocks, self.bits, magic = TAIL.unpack(self.file.read_at(TAIL.size, size - TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        numbers = 2 * self.documents + 1 + 2 * (self.blocks + 1)
        index = np.frombuffer(self.file.read_at(8 * numbers, size - TAIL.size - 8 * numbers), "<i8")
        self.names, self.starts, self.block_starts, self.offsets = np.split(
            index, np.cumsum([self.documents, self.documents + 1, self.blocks + 1]))

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    @cached_property
    def ids(self) -> int:
        return int(self.starts[-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from number ``start`` up to, but not including, ``stop``."""
        parts = [np.empty(0, np.uint32)]
        block = int(np.searchsorted(self.block_starts, start, side="right")) - 1
        while start < stop:
            skip, end = start - int(self.block_starts[block]), min(stop, int(self.block_starts[block + 1]))
            first = skip // 8  # ids before a whole byte
            at = int(self.offsets[block]) + first * self.bits
            length = min(int(self.offsets[block + 1]) - at, -(-(end - start + 8) * self.bits // 8))
            parts.append(unpack_bits(self.file.read_at(length, at), end - start, self.bits, skip - 8 * first))
            start, block = end, block + 1
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """The ids of one document; KeyError if the file doesn't have it."""
        at = self.nameless + int(np.searchsorted(self.names[self.nameless:], doc_id))
        if at == self.documents or self.names[at] != doc_id:
            raise KeyError(doc_id)
        return self.read(int(self.starts[at]), int(self.starts[at + 1]))


class _Writer:
    def __init__(self, path: str, bits: int):
        system, path = _open(path)
        system.create_dir(path.rsplit("/", 1)[0])
        self.file, self.bits = system.open_output_stream(path), bits
        self.names, self.nameless, self.sizes, self.held, self.waiting = [], 0, [], [], 0
        self.blocks, self.offsets = [0], [0]

    def add(self, name: int | None, ids: np.ndarray) -> None:
        self.names.append(name or 0)
        self.nameless += name is None
        self.sizes.append(len(ids))
        self.held.append(ids)
        self.waiting += len(ids)
        if self.waiting >= BLOCK_IDS:
            self._flush()

    def _flush(self) -> None:
        if self.waiting:
            data = pack_bits(np.concatenate(self.held), self.bits)
            self.file.write(data)
            self.blocks.append(self.blocks[-1] + self.waiting)
            self.offsets.append(self.offsets[-1] + len(data))
        self.held, self.waiting = [], 0

    def close(self) -> int:
        self._flush()
        for numbers in (self.names, np.cumsum([0, *self.sizes]), self.blocks, self.offsets):
            self.file.write(np.array(numbers, "<i8").tobytes())
        self.file.write(TAIL.pack(len(self.names), self.nameless, len(self.blocks) - 1, self.bits, MAGIC))
        self.file.close()
        return self.blocks[-1]


def in_id_order(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                file_documents: int = FILE_DOCUMENTS) -> DataFrame:
    """``doc_id, text`` in ascending order over partitions of about ``file_documents`` rows.

    Rows without id come first; those that share an id are ordered by their text's hash.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.repartitionByRange(-(-rows.count() // file_documents) or 1, "doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text"))


def write_token_files(tokens: DataFrame, folder: str, vocabulary: int) -> None:
    """Write one file per partition, in the order of the rows, to a new folder.

    ``tokens`` has ``doc_id`` and ``token_ids``, which holds little-endian unsigned 32-bit numbers;
    null counts as none. An id of ``vocabulary`` or more that doesn't fit its bits fails the job. Every
    task must reach the folder under its name. An empty table gives a manifest without files.
    """
    bits = bits_per_id(vocabulary)

    def run(batches):
        part, writer = TaskContext.get().partitionId(), None
        name = f"part-{part:06d}-{uuid.uuid4().hex}.bin"
        for batch in batches:
            for doc_id, ids in zip(batch.column(0), batch.column(1)):
                writer = writer or _Writer(f"{folder}/{name}", bits)
                writer.add(doc_id.as_py(), np.frombuffer(ids.as_py() or b"", "<u4"))
        if writer:
            total = writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "documents": [len(writer.names)], "ids": [total]})

    tokens.select("doc_id", "token_ids").mapInArrow(run, "part long, file string, documents long, ids long").write.parquet(
        f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, token_ids`` of each document, from the files alone.

    ``start`` is the number of ids in all documents before it, over all files.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    files = manifest.select("file", F.coalesce(before, F.lit(0)).alias("first")).repartition(max(1, manifest.count()))

    def run(batches):
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with TokenFile(f"{folder}/{name}") as file:
                    yield from _documents(file, first)

    return files.mapInArrow(run, "doc_id long, start long, token_ids binary")


def _documents(file: TokenFile, first: int):
    """All documents of a file, about a block at a time."""
    at = 0
    while at < file.documents:
        stop = max(at + 1, int(np.searchsorted(file.starts, file.starts[at] + BLOCK_IDS, side="right")) - 1)
        stop = min(stop, file.documents, at + BLOCK_IDS)
        starts = file.starts[at:stop + 1]
        ids = file.read(int(starts[0]), int(starts[-1])).astype("<u4")
        texts = [ids[a:b].tobytes() for a, b in zip(starts - starts[0], starts[1:] - starts[0])]
        nameless = np.arange(at, stop) < file.nameless
        yield pa.RecordBatch.from_arrays(
            [pa.array(file.names[at:stop], mask=nameless), pa.array(first + starts[:-1]), pa.array(texts, pa.binary())],
            ["doc_id", "start", "token_ids"])
        at = stop


def write_documents(docs: DataFrame, folder: str, rank_file: str, vocabulary: int = VOCABULARY) -> None:
    """Tokenise documents and write them to a new folder in ascending order of ``doc_id``.

    Each one ends with the end token; a null or empty text is that token alone.
    """
    pieces = token_pieces(in_id_order(docs), rank_file, WHOLE, END_TOKEN)
    write_token_files(pieces, folder, vocabulary)


def token_files_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all ``documents`` to token files under the output root and list what these hold.

    ``tokenizers`` is the folder of the rank file, by default the one that the environment variable
    TOKENIZER_DIR names. The checksum is that of a document's ids as 32-bit numbers.
    """
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    target = f"{output_root(spark)}/token-files/{uuid.uuid4().hex}"
    write_documents(spark.read.parquet(f"{folder}/documents.parquet"), target, rank_file)
    return read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
