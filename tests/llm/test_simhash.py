import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tallyframe.llm.key_marks import KeyMarks
from tallyframe.llm.simhash import fingerprint, golay_keys, near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        {c: " " for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Smallest id reachable over steps of at most four bits, by comparing all pairs."""
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, a in values.items():
            for j, b in values.items():
                if (a ^ b).bit_count() <= 4 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    other = one.copy()
    for k in range(len(one)):
        for bit in rng.choice(64, k % 4 + 1, replace=False):
            other[k] ^= np.uint64(1) << np.uint64(bit)
    shared = [{(row, key) for row, key in zip(*golay_keys(values))} for values in (one, other)]
    assert {row for row, _ in shared[0] & shared[1]} == set(range(len(one)))


def test_groups_match_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 200))) for _ in range(25)]
    for text in list(texts):  # made-up copies with a changed word or more
        for k in range(6):
            edited = text.split()
            for _ in range(k):
                edited[rng.randrange(len(edited))] = "x"
            texts.append(" ".join(edited))
    texts += ["", None, "  \t\n", "One two", "one TWO", "ÉTÉ one", "été one", "long " * 50_000]
    rows = [(i * 3, text, "unused") for i, text in enumerate(texts)]
    values = {i: plain_fingerprint(text) for i, text, _ in rows}
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == values
    assert {r.doc_id: r.component_id for r in found} == plain_groups(values)
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert {r.doc_id for r in kept.collect()} == set(plain_groups(values).values())


def test_odd_rows(spark):
    rows = [(7, "a b c d e", ""), (7, "a b c d e", ""), (None, "a b c d e", ""), (None, "z y x w v", ""), (9, "a b c d e", "")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(7, 7), (7, 7), (None, 7), (None, None), (9, 7)], key=str)
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id for r in kept), key=str) == [7, None, None]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_that_share_an_id_both_stay(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(rng.choices([f"w{i}" for i in range(300)], k=80)) for _ in range(3))
    rows = [(5, a, "x"), (9, a, "x"), (9, b, "x"), (3, c, "x"), (3, c.upper(), "x"), (2, None, "x"), (4, "", None)]
    rows += [(k, f"{k} {k + 1} {k + 2} {k + 3}", "x") for k in range(100, 400)]
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((r.doc_id, (r.text or "").lower()) for r in kept if r.doc_id < 100) == [(2, ""), (3, c), (5, a), (9, b)]
    assert len(kept) == 304
    assert without_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_marks_miss_no_key(spark):
    keys = spark.range(0, 30_000, 3).withColumnRenamed("id", "key")
    rows = KeyMarks(keys, "key").tag(spark.range(30_000).union(spark.sql("select cast(null as long)")), F.col("id"), "may").collect()
    assert len(rows) == 30_001 and all(r.may for r in rows if r.id is not None and r.id % 3 == 0)
    assert sum(r.may for r in rows if r.id is None or r.id % 3) < 3000 and not any(r.may for r in rows if r.id is None)


def test_fingerprint_of_few_words():
    assert fingerprint("A b") == xxhash.xxh64_intdigest("a b", 42)
    assert fingerprint(None) == 0
