"""Writing result tables.

Tables are Parquet folders under one output root. Writing replaces the table's previous
contents (or, with ``partition_by`` and dynamic overwrite, only the partitions present in
the new rows), so rerunning a job never appends twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import output_root


def table_location(spark: SparkSession, table: str, root: str | None = None) -> str:
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/{table}"


def write_table(df: DataFrame, table: str, root: str | None = None,
                partition_by: list[str] | None = None, only_present_partitions: bool = False) -> str:
    """Write ``df`` as table ``table`` and return its location.

    With ``only_present_partitions`` the write replaces only the partitions that occur in
    ``df`` (dynamic partition overwrite); otherwise the whole table is replaced.
    """
    spark = df.sparkSession
    path = table_location(spark, table, root)
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if only_present_partitions else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(folder) and any(not x.getPath().getName().startswith(("_", ".")) for x in files.listStatus(folder))


def read_dates(spark: SparkSession, path: str, schema: StructType | str, date_column: str, dates: list[str]) -> DataFrame | None:
    """The rows of some dates from a table whose outermost partitions are dates, or None if it has none of them.

    Folders of other dates aren't even listed, so the cost follows the dates and not the table's age,
    and Spark knows the real size of what it joins.
    """
    folders = [x for x in (f"{path}/{date_column}={date}" for date in dates) if table_exists(spark, x)]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else None
