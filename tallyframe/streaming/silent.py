"""Students who enrol in a course and hand in nothing, noticed while there is time to help."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import SCHEMAS
from .purchases import _run

DAYS = 14
DAY_MICROS = 86_400_000_000
NOTICES = "student_id long, course_id long, enrolled long, answered boolean, batch_id long"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(time))


def _stream(spark: SparkSession, table: str, folder: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, as there may be more pairs than fit in memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def _write(folder: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder)
    return apply


def run_silent_students(spark: SparkSession, enrolments_dir: str, homework_dir: str, links: DataFrame, notices_dir: str,
                        checkpoint_dir: str, days: int = DAYS, files_per_batch: int | None = None, available_now: bool = True):
    """Follow both streams and write where each touched student and course stand.

    A pair's state is its earliest enrolment and the times of its submissions, no more than a student
    hands in for one course. One of the streams may run ahead, and rows may come in any order or
    twice. A second query keeps the time of the latest submission of all. Restarting with the same
    folders resumes both, and a replayed micro-batch replaces its own rows.
    """
    of_course = links.where("course_id is not null").select("homework_id", "course_id").distinct()
    enrolments = _stream(spark, "enrolments", enrolments_dir, files_per_batch).join(of_course.select("course_id").distinct(), "course_id")
    submissions = _stream(spark, "homework_done", homework_dir, files_per_batch)
    never = F.lit(None).cast("long")
    events = enrolments.select("student_id", "course_id", _micros("created_at").alias("enrolled"), never.alias("submitted")).union(
        submissions.join(of_course, "homework_id").select("student_id", "course_id", never, _micros("submitted_at")))
    pairs = events.groupBy("student_id", "course_id").agg(F.min("enrolled").alias("enrolled"), F.collect_set("submitted").alias("times"))
    in_time = F.exists("times", lambda x: x.between(F.col("enrolled"), F.col("enrolled") + days * DAY_MICROS))
    changes = pairs.where("enrolled is not null").select("student_id", "course_id", "enrolled", in_time.alias("answered"))
    with _state_on_disk(spark):
        followed = _run(changes.writeStream.outputMode("update").foreachBatch(_write(f"{notices_dir}/pairs"))
                        .option("checkpointLocation", f"{checkpoint_dir}/pairs"), available_now)
    latest = _stream(spark, "homework_done", homework_dir, files_per_batch).agg(F.max(_micros("submitted_at")).alias("latest"))
    _run(latest.writeStream.outputMode("update").foreachBatch(_write(f"{notices_dir}/latest"))
         .option("checkpointLocation", f"{checkpoint_dir}/latest"), available_now)
    return followed


def read_silent_students(spark: SparkSession, notices_dir: str, days: int = DAYS) -> DataFrame:
    """The notices that hold by what has been read so far: pairs without a submission from the first
    enrolment to ``days`` later, if later submissions show that this time has passed."""
    pairs = spark.read.schema(NOTICES).parquet(f"{notices_dir}/pairs").groupBy("student_id", "course_id").agg(
        F.max_by(F.struct("enrolled", "answered"), "batch_id").alias("now"))
    latest = spark.read.schema("latest long, batch_id long").parquet(f"{notices_dir}/latest").agg(F.max("latest").alias("latest"))
    silent = F.col("now.enrolled") + days * DAY_MICROS
    return pairs.join(F.broadcast(latest), silent <= F.col("latest")).where("not now.answered").select(
        "student_id", "course_id", F.timestamp_add("MICROSECOND", F.col("now.enrolled"), _epoch()).alias("enrolled_at"),
        F.timestamp_add("MICROSECOND", silent, _epoch()).alias("silent_at"))
