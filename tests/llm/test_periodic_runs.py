import random

import numpy as np
import pytest

from tallyframe.llm.periodic_runs import COVER, CYCLE, CommonExtensions, find_runs, periodic_runs, run_digests


def plain_runs(words, shortest=12):
    """Every maximal stretch of each period; of the periods of one stretch, the smallest."""
    runs, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, 2 * q):
                runs.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((start, length, q) for (start, length), q in runs.items()), key=lambda x: (x[0], x[2]))


def test_cover_has_every_difference():
    assert {(a - b) % CYCLE for a in COVER for b in COVER} == set(range(CYCLE))


def made_up_texts(seed, texts=120):
    rng = random.Random(seed)
    for _ in range(texts):
        words = rng.choices([b"a", b"b", b"c", b"d"][:rng.randint(1, 4)], k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):  # repeats, and repeats of repeats
            at = rng.randint(0, len(words))
            words[at:at] = words[at:at + rng.randint(1, 40)] * rng.randint(1, 4)
        yield words


@pytest.mark.parametrize("shortest", [12, 2, 7])
def test_runs_match_a_plain_search(shortest):
    texts = [*made_up_texts(1), [b"w"] * 3000, [b"%d" % (k % 700) for k in range(5000)], [b"%d" % k for k in range(500)]]
    for words, runs in zip(texts, find_runs(texts, shortest)):
        assert [tuple(x) for x in runs.tolist()] == plain_runs(words, shortest)


def test_common_extensions_match_comparison():
    rng = np.random.default_rng(3)
    values = np.tile(rng.integers(0, 2, 97), 8)
    values[400] = 2
    values = np.append(values, 9)
    i, j = np.sort(rng.choice(len(values) - 1, (2000, 2)), axis=1)[(slice(None))].T
    i, j = i[i < j], j[i < j]
    found = CommonExtensions(values, np.zeros(len(values), np.int64))(i, j)
    for a, b, size in zip(i, j, found):
        assert (values[a:a + size] == values[b:b + size]).all() and values[a + size] != values[b + size]


def test_rows(spark):
    twice = " ".join(f"w{k}" for k in range(8))
    rows = [(1, f"so {twice}\n{twice}\t end", "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (None, "no " * 20, "x"), (5, "é é", None)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found))
    assert got == [(0, 20, [(0, 20, 1)], "no"), (1, 18, [(1, 16, 8)], f"so {twice} end"), (2, 0, [], ""), (3, 0, [], ""), (3, 0, [], ""),
                   (5, 1, [], "é é")]
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digests_name_the_longest_run(spark):
    ten, nine = "a b c d e f g h i j", "k l m n o p q r s"
    docs = spark.createDataFrame([(1, f"{nine} {nine} x {ten} {ten}"), (2, "a b c")], "doc_id long, text string")
    one, two = run_digests(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 19, 20, 10, 2000) and tuple(two)[:6] == (2, 0, None, None, None, None)
    assert two.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # of nothing
