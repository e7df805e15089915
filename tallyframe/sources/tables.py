"""Loading raw tables with declared schemas.

The declared schema is applied at read time so that Parquet column pruning and filter
pushdown work, and so that a file with a missing or retyped column fails the run instead
of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import CATALOGUE, COPY_KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """A table on disk lacks a declared column or stores it with another type."""


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if declared == found:
        return True
    # Parquet files written without time-zone semantics may surface either timestamp flavour.
    stamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(declared, stamps) and isinstance(found, stamps)


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    present = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"table {name} lacks declared column(s): {', '.join(missing)}")
    wrong = [f"{f.name} ({present[f.name].simpleString()} != {f.dataType.simpleString()})"
             for f in declared.fields if not _compatible(f.dataType, present[f.name])]
    if wrong:
        raise SchemaMismatch(f"table {name} has retyped column(s): {', '.join(wrong)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | None, name: str,
               schema: T.StructType | None = None, checked: bool = False) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, after checking the
    file's own footer schema against it (a metadata read, no data scan).

    Without a folder, the table is read from the catalogue. ``checked`` skips the check for a
    table already checked in this job.
    """
    declared = schema if schema is not None else SCHEMAS[name]
    if data_dir is None:
        table = spark.table(f"{CATALOGUE[name]}.{name}")
        check_schema(table.schema, declared, name)
        return table.select(*declared.names)
    path = table_path(data_dir, name)
    if not checked:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def drop_copies(df: DataFrame, name: str) -> DataFrame:
    """Remove exact repeats of a row.

    Tables whose rows are copies whenever a key column is equal deduplicate on that key;
    others fall back to a whole-row ``distinct``.
    """
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df.distinct()


class Tables:
    """Lazy accessors for the raw tables of one data folder, or of the catalogue if it is None.

    ``tables.purchases`` is the table as stored; ``tables.distinct("purchases")`` has
    exact repeats removed.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None):
        self.spark = spark
        self.data_dir = data_dir
        self._checked: set[str] = set()

    def read(self, name: str) -> DataFrame:
        """A fresh read of the table; its footer schema is checked on the first read only."""
        df = read_table(self.spark, self.data_dir, name, checked=name in self._checked)
        self._checked.add(name)
        return df

    def distinct(self, name: str, where: Column | None = None) -> DataFrame:
        """The table with exact repeats removed, keeping only rows matching ``where``.

        Copies are identical rows, so filtering before removing them is exact, and it
        lets the filter reach the Parquet scan (a filter above the deduplicating
        aggregate could not be pushed below it).
        """
        df = self.read(name)
        return drop_copies(df if where is None else df.where(where), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
