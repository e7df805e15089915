"""Training rows for the text classifiers."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int):
    """CRC-32 of the id as text, modulo ``folds``: fixed, and the same on every system."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, rows_per_class: int,
                    longest: int, id_column: str = "doc_id", text_column: str = "text") -> list[tuple[str, int]]:
    """Up to ``rows_per_class`` texts with label 0 and as many with label 1, for training.

    The ids' hashes order the rows, so the choice is random but always the same. Texts over
    ``longest`` characters, null texts and null labels are left out, and so are near copies of
    texts already chosen, whose words would look typical of their label. The driver gets at
    most ``2 * rows_per_class * longest`` characters.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(3 * rows_per_class)
              for label in (0, 1)]
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .where(F.length("text") <= longest).join(F.broadcast(chosen[0].union(chosen[1])), "id")
            .orderBy(F.xxhash64("id"), "text", "label"))
    per_class = [rows.where(F.col("label") == label).limit(rows_per_class) for label in (0, 1)]
    return _without_copies([tuple(row) for row in per_class[0].union(per_class[1]).select("text", "label").collect()])


def _without_copies(rows: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Leaves out a text if two of its four lowest hashes of word triples, or its only ones,
    are those of one text before it."""
    kept, owners = [], {}
    for row in rows:
        words = row[0].split()
        lowest = sorted({zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))})[:4]
        shared = Counter(owners[x] for x in lowest if x in owners)
        if max(shared.values(), default=0) < min(2, len(lowest)):
            kept.append(row)
            for x in lowest:
                owners.setdefault(x, len(kept))
    return kept
