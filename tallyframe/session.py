"""Session construction and the shared folders a job writes to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Settings every job assumes: UTC wall clock, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tallyframe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must point at shared storage. Only a local session with no
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_spark_subdir(current) else current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="tallyframe-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def _is_spark_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the configured root.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has somewhere shared to write."""
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_root(spark)


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.tallyframe.output.dir`` if set, else a
    ``tables`` folder beside the checkpoints."""
    configured = spark.conf.get("spark.tallyframe.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tallyframe-tables"


def stage_table(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder as Parquet and read it back.

    Later reads start from the files, so a lost executor costs no recomputation, the plan
    stays short in loops, and Spark knows the table's real size when it picks joins. The
    files go when the session ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_dates(df: DataFrame, date_column: str) -> tuple[DataFrame, list[str]]:
    """``stage_table``, and the distinct dates of ``date_column``, gathered while the rows are written.

    They come as Spark writes them in folder names: Python has no dates after the year 9999, which
    a mistyped year can give.
    """
    seen = Observation()
    rows = stage_table(df.observe(seen, F.collect_set(F.col(date_column).cast("string")).alias("dates")))
    return rows, seen.get["dates"]
