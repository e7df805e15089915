"""Which enrolments end with the student leaving the course."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...operators import row_values
from ...session import ensure_checkpoint_dir, stage_table
from ...sources import Tables, write_table
from . import HOLDOUT_BUCKETS

QUALITY_TABLE = "dropout_risk_quality"
CATEGORIES = ["city", "subject", "subject_type", "course_type"]
NUMBERS = ["submissions", "different_homework", "homework_share", "homework_in_course", "days_to_homework", "days_since_homework",
           "days_enrolled", "month", "enrolments", "courses_taken", "submissions_elsewhere", "days_since_start"]
STEPS = 1000  # of log-odds that scores are counted in
MOST_ODDS = 8.0


def enrolment_features(enrolments: DataFrame, students: DataFrame, courses: DataFrame, submissions: DataFrame,
                       links: DataFrame) -> DataFrame:
    """One row per student and course with what is known of both, and ``dropped``.

    Only ``dropped`` depends on the active flag: it is 1 if the latest enrolment is inactive.
    Homework counts once per submission and course, although it may belong to several lessons.
    """
    latest = F.max(F.struct("created_at", (1 - F.col("active")).alias("left")))
    pairs = enrolments.groupBy("student_id", "course_id").agg(
        latest["left"].alias("dropped"), F.min("created_at").alias("first_at"), F.count_distinct("created_at").alias("enrolments"))
    of_course = links.where("course_id is not null").select("homework_id", "course_id").distinct()
    done = submissions.join(of_course, "homework_id").groupBy("student_id", "course_id").agg(
        F.count("*").alias("submissions"), F.count_distinct("homework_id").alias("different_homework"),
        F.min("submitted_at").alias("_first_done"), F.max("submitted_at").alias("_last_done"))
    per_student = pairs.groupBy("student_id").agg(F.count("*").alias("courses_taken"))
    activity = submissions.groupBy("student_id").agg(F.count("*").alias("_all_done"))
    size = of_course.groupBy("course_id").agg(F.count("*").alias("homework_in_course"))
    now = row_values(enrolments.agg(F.max("created_at").alias("now")))["now"]
    rows = (pairs.join(done, ["student_id", "course_id"], "left").join(per_student, "student_id").join(activity, "student_id", "left")
            .join(size, "course_id", "left").join(students.select("student_id", "city"), "student_id", "left")
            .join(courses.select("course_id", "subject", "subject_type", "course_type", "starts_at"), "course_id", "left"))
    made = F.coalesce("submissions", F.lit(0))
    found = {
        "submissions": made, "different_homework": F.col("different_homework"), "homework_in_course": F.col("homework_in_course"),
        "homework_share": F.col("different_homework") / F.col("homework_in_course"),
        "days_to_homework": F.datediff("_first_done", "first_at"), "days_since_homework": F.datediff(now, F.col("_last_done")),
        "days_enrolled": F.datediff(now, F.col("first_at")), "month": F.month("first_at"), "enrolments": F.col("enrolments"),
        "courses_taken": F.col("courses_taken"), "submissions_elsewhere": F.coalesce("_all_done", F.lit(0)) - made,
        "days_since_start": F.datediff("first_at", F.expr("try_cast(starts_at as date)"))}
    missing = {"days_to_homework": -1000.0, "days_since_homework": 10_000.0, "days_since_start": -10_000.0}
    return rows.select(
        "student_id", "course_id", F.col("dropped").cast("int").alias("dropped"), *CATEGORIES,
        *(F.coalesce(found[name].cast("double"), F.lit(missing.get(name, 0.0))).alias(name) for name in NUMBERS),
        (F.pmod(F.xxhash64("student_id", "course_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("is_holdout"))


def _calibration(scored: DataFrame) -> tuple[float, float]:
    """Slope and shift that turn the trees' log-odds into those of leaving.

    The slope, from 0 to 2, fits the rows that the trees didn't learn from, so scores that tell
    nothing about them shrink to the mean. The shift makes the mean risk of all rows the share that
    left. Scores are counted in ``STEPS`` steps first, so the driver gets few rows.
    """
    step = F.round(F.col("odds") * STEPS / (2 * MOST_ODDS)).alias("step")
    counted = scored.groupBy("checks", step).agg(F.count("*"), F.sum("dropped")).collect()
    checks, odds, rows, left = np.array([tuple(map(float, x)) for x in counted]).T
    odds = odds * 2 * MOST_ODDS / STEPS

    def shift(slope: float, used: np.ndarray) -> float:
        low, high = -4 * MOST_ODDS, 4 * MOST_ODDS
        for _ in range(50):
            middle = (low + high) / 2
            few = (rows[used] / (1 + np.exp(-slope * odds[used] - middle))).sum() < left[used].sum()
            low, high = (middle, high) if few else (low, middle)
        return low

    def loss(slope: float) -> float:
        z = slope * odds[held] + shift(slope, held)
        return float((rows[held] * np.logaddexp(0, z) - left[held] * z).sum())

    held = checks == 1
    slope = min(np.linspace(0, 2, 41), key=loss) if held.any() else 1.0
    return float(slope), shift(slope, np.ones(len(rows), bool))


def _risk(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def dropout_risk(features: DataFrame, seed: int = 5) -> tuple[DataFrame, DataFrame]:
    """Score every enrolment, and say how good the scores are on those kept out of the learning.

    Returns ``student_id, course_id, dropped, risk`` and a table with one row: ``enrolments`` held
    out, ``dropped_share``, ``mean_risk``, ``auc`` (the chance that one who left has a higher risk than
    one who stayed), ``squared_error`` and that of the mean alone, ``mean_squared_error``. If all or
    none left, everyone's risk is that share. Trees are added while they improve the scores of a
    quarter of the learning rows.
    """
    rows = stage_table(features)
    rows = rows.withColumn("checks", F.pmod(F.xxhash64("course_id", "student_id"), F.lit(4)) == 0)
    learning = rows.where(~F.col("is_holdout"))
    if learning.select("dropped").distinct().count() < 2:
        share = row_values(rows.agg(F.avg("dropped").alias("share")))["share"]
        scored = rows.withColumn("risk", share)
    else:
        ensure_checkpoint_dir(features.sparkSession)
        codes = [f"{name}_code" for name in CATEGORIES]
        model = Pipeline(stages=[
            StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
            VectorAssembler(inputCols=[*codes, *NUMBERS], outputCol="features"),
            GBTClassifier(labelCol="dropped", maxIter=20, maxDepth=4, maxBins=256, minInstancesPerNode=30, stepSize=0.1,
                          validationIndicatorCol="checks", seed=seed),
        ]).fit(learning)
        chance = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-3)), F.lit(1 - 1e-3))
        scored = stage_table(model.transform(rows).select(*rows.columns, F.log(chance / (1 - chance)).alias("odds")))
        slope, shift = _calibration(scored.where(~F.col("is_holdout")))
        scored = scored.withColumn("risk", _risk(F.col("odds") * slope + shift))
    return scored.select("student_id", "course_id", "dropped", "risk"), _quality(scored.where("is_holdout"))


def _quality(held_out: DataFrame) -> DataFrame:
    """Scores are counted per thousandth before they are ranked, so the window has few rows."""
    sums = held_out.agg(
        F.count("*").alias("enrolments"), F.avg("dropped").alias("dropped_share"), F.avg("risk").alias("mean_risk"),
        F.avg((F.col("risk") - F.col("dropped")) ** 2).alias("squared_error"), F.var_pop("dropped").alias("mean_squared_error"))
    steps = held_out.groupBy(F.round("risk", 3).alias("step")).agg(F.sum("dropped").alias("left"), F.sum(1 - F.col("dropped")).alias("stayed"))
    below = F.coalesce(F.sum("stayed").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wins = steps.select("left", "stayed", (F.col("left") * (below + F.col("stayed") / 2)).alias("wins"))
    auc = wins.agg(F.try_divide(F.sum("wins"), F.sum("left") * F.sum("stayed")).alias("auc"))
    return sums.withColumn("auc", row_values(auc)["auc"]).select(
        "enrolments", "dropped_share", "mean_risk", "auc", "squared_error", "mean_squared_error")


def dropout_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every enrolment; the scores' quality is written as table ``dropout_risk_quality``."""
    t = Tables(spark, data_dir)
    scored, quality = dropout_risk(enrolment_features(t.enrolments, t.students, t.courses, t.distinct("homework_done"), t.homework_links))
    write_table(quality, QUALITY_TABLE)
    return scored
