import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyframe.llm.token_files import (BLOCK_IDS, TokenFile, bits_per_id, in_id_order, pack_bits, read_token_files, token_files_job,
                                        unpack_bits, write_token_files)

from ..conftest import data_dir

SCHEMA = "doc_id long, token_ids binary, file string"


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 25, 31, 32])
def test_bits_round_trip(bits):
    rng = np.random.default_rng(bits)
    for size in (0, 1, 7, 8, 9, 1000):
        ids = rng.integers(0, 1 << bits, size, dtype=np.uint64).astype(np.uint32)
        data = pack_bits(ids, bits)
        assert len(data) == -(-size * bits // 8)
        assert (unpack_bits(data, size, bits) == ids).all()
        assert (unpack_bits(data, size // 2, bits, size // 3) == ids[size // 3:][:size // 2]).all()


def test_width_is_the_least_that_fits():
    assert [bits_per_id(x) for x in (1, 2, 3, 50_257, 65_536, 65_537)] == [1, 1, 2, 16, 16, 17]
    with pytest.raises(ValueError):
        pack_bits(np.array([8]), 3)


def test_files_give_back_what_was_written(spark):
    rng = np.random.default_rng(1)
    made = {k: rng.integers(0, 5000, size).astype("<u4") for k, size in enumerate([3, 0, 70_000, 1, 150_000, 40, 9, 100_000, 5, 5])}
    rows = [(k, ids.tobytes(), "unused") for k, ids in made.items()] + [(None, None, "")]
    folder = f"{tempfile.mkdtemp(prefix='run-')}/ids"
    table = spark.createDataFrame(rows, SCHEMA).repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    write_token_files(table, folder, 5000)
    found = {r.doc_id: r for r in read_token_files(spark, folder).collect()}
    start = 0
    for k in (None, *made):
        ids = made.get(k, np.empty(0, "<u4"))
        assert (found[k].start, bytes(found[k].token_ids)) == (start, ids.tobytes())
        start += len(ids)
    names = [x for x in os.listdir(folder) if x.endswith(".bin")]
    assert sum(os.path.getsize(f"{folder}/{x}") for x in names) < start * 13 / 8 + 1000
    for name in names:  # random access
        with TokenFile(f"{folder}/{name}") as file:
            everything = file.read(0, file.ids)
            for a, b in rng.integers(0, file.ids + 1, (20, 2)):
                assert (file.read(a, b) == everything[a:b]).all()
            for k in file.names[file.nameless:].tolist():
                assert (file.document(k) == made[k]).all()
            with pytest.raises(KeyError):
                file.document(999)
    assert BLOCK_IDS < 70_000


def test_no_rows_and_repeated_ids(spark):
    folder = f"{tempfile.mkdtemp(prefix='run-')}/none"
    write_token_files(spark.createDataFrame([], SCHEMA), folder, 10)
    assert read_token_files(spark, folder).count() == 0
    docs = spark.createDataFrame([(2, "b", 0), (1, "x", 0), (1, "y", 0), (1, "x", 0), (None, None, 0)], "doc_id long, text string, start int")
    assert [r.doc_id for r in in_id_order(docs, file_documents=2).collect()] == [None, 1, 1, 1, 2]


def test_documents_match_the_tokenizer(spark):
    folder = data_dir("odd")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    found = {r.doc_id: r for r in token_files_job(spark, folder).collect()}
    docs = sorted(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
    start = 0
    for (doc_id, text), ids in zip(docs, tokenizer.encode_batch([x or "" for _, x in docs], add_special_tokens=False)):
        ids = np.array([*ids.ids, 2], "<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(found) == len(docs)
