"""A compact test of whether a key may be in a set, to keep other rows out of a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage_table

PIECE_BITS = 1 << 15  # of one of Spark's bitmaps
MOST_PIECES = 1 << 12  # 16 MB at most, however many keys there are
BITS_PER_KEY = 16


class KeyMarks:
    """One bit per key's hash. A key of the set always passes; others pass by chance, one in
    ``BITS_PER_KEY`` or, where the bits no longer suffice, more."""

    def __init__(self, keys: DataFrame, column: str):
        keys = stage_table(keys.select(F.col(column).alias("key")))
        self.pieces = min(MOST_PIECES, keys.count() * BITS_PER_KEY // PIECE_BITS + 1)
        place = self._place(F.col("key"))
        self.marks = stage_table(keys.where("key is not null").groupBy(F.floor(place / PIECE_BITS).alias("_piece")).agg(
            F.bitmap_construct_agg(place % PIECE_BITS).alias("_marks")))

    def _place(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.pieces * PIECE_BITS).cast("long"))

    def tag(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Adds the boolean ``name``: whether ``key`` may be in the set; false for null."""
        place = self._place(key)
        byte = F.conv(F.hex(F.substring("_marks", (F.floor(place % PIECE_BITS / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        bit = F.expr("_byte >> _bit & 1") == 1
        return (rows.withColumn("_piece", F.when(key.isNotNull(), F.floor(place / PIECE_BITS)))
                .join(F.broadcast(self.marks), "_piece", "left")
                .withColumns({"_byte": byte, "_bit": (place % 8).cast("int")})
                .withColumn(name, F.coalesce(bit, F.lit(False))).drop("_piece", "_marks", "_byte", "_bit"))
