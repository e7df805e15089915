"""Tables that are merged into rather than rewritten in place.

Spark cannot overwrite a Parquet folder it is reading, and a half-written overwrite
loses data if an executor or the driver dies. A merge therefore writes a complete new
version into a fresh folder ``<table>/version-<seq>-<run id>`` and commits it by writing the
``_SUCCESS`` marker last (Spark's committer does this). Readers take the committed
version with the highest sequence number; an uncommitted folder left by a crash is
ignored and never reused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .sinks import table_location


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    """(sequence, run id, folder) of committed versions under ``path``, oldest first."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("version-"):
            continue
        seq, _, run = name[len("version-"):].partition("-")
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if seq.isdigit() and fs.exists(done):
            found.append((int(seq), run, status.getPath().toString()))
    return sorted(found)


def read_current(spark: SparkSession, table: str, root: str | None = None) -> DataFrame | None:
    """The latest committed version of ``table``, or None if it has none."""
    versions = committed_versions(spark, table_location(spark, table, root))
    return spark.read.parquet(versions[-1][2]) if versions else None


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def write_next(df: DataFrame, table: str, root: str | None = None, run: str | None = None) -> str:
    """Write ``df`` as the next version of ``table`` and return its folder. ``run`` tags
    the version so that writes to several tables can be matched up."""
    spark = df.sparkSession
    base = table_location(spark, table, root)
    versions = committed_versions(spark, base)
    seq = versions[-1][0] + 1 if versions else 1
    folder = f"{base}/version-{seq:08d}-{run or new_run_id()}"
    df.write.mode("errorifexists").parquet(folder)
    return folder
