import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm.hard_negatives import PRIMES, hard_negatives, needed_primes, residue_products, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_negatives(rows, is_anchor, positives=5, negatives=3):
    rows = [(k, label, [math.floor(256 * float(x)) for x in vector]) for k, label, vector in rows]
    found = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), k, kind) for k, kind, other in rows if k != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [(k, s) for s, k, kind in scored if kind != label and 50 * -score <= 100 * -s <= 95 * -score][:negatives]
            found |= {(anchor, positive, rank, k, -score, -s) for rank, (k, s) in enumerate(fit, 1)}
    return found


def test_products_are_exact():
    rng = np.random.default_rng(2)
    for bits, size in ((9, 64), (20, 3000), (3, 1)):
        a, b = (rng.integers(-1 << bits, 1 << bits, (n, size)) for n in (7, 11))
        primes = needed_primes((1 << 2 * bits) * size)
        assert (residue_products(a, b, primes) == a @ b.T).all()
    assert math.prod(PRIMES) < 1 << 62
    with pytest.raises(ValueError):
        needed_primes(1 << 60)


@pytest.mark.parametrize("blocks", [(16_384, 8_192), (40, 7)])
def test_matches_a_plain_search(spark, blocks):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 8))
    vectors = centres[rng.integers(0, 4, 300)] + 0.3 * rng.normal(size=(300, 8))
    vectors[50:80] = vectors[20:50]  # equal scores
    rows = [(3 * k - 90, vector, int(label)) for k, (vector, label) in enumerate(zip(np.float32(vectors).tolist(), rng.integers(0, 3, 300)))]
    odd = [(5000, None, 1), (5010, [float("nan")] * 8, 1), (5020, [None] * 8, 1), (5030, [1.0] * 8, None), (None, [1.0] * 8, 1), (5040, [], 1), rows[5], rows[10]]
    table = spark.createDataFrame([(*x, "unused") for x in rows + odd], SCHEMA).repartition(3)
    found = hard_negatives(whole_vectors(table), F.col("vec_id") % 10 == 0, block_rows=blocks[0], block_anchors=blocks[1]).collect()
    want = plain_negatives([(k, label, vector) for k, vector, label in rows], lambda k: k % 10 == 0)
    assert len(found) == len(want) > 100 and {tuple(x) for x in found} == want


def test_no_rows_and_unequal_lengths(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(whole_vectors(empty), F.col("vec_id") > 0).count() == 0
    mixed = spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0, 2.0], 1, "")], SCHEMA)
    with pytest.raises(ValueError, match="1 to 2 components"):
        hard_negatives(whole_vectors(mixed), F.col("vec_id") > 0)
