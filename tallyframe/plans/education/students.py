"""Reports about students: their activity, their cities and the subjects they take up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import ratio
from ...operators import exact_percentiles, key_marker, share_of_total
from ...session import stage_table
from ...sources import Tables


def student_activity_summary(students: DataFrame, enrolments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per student: courses taken and left, homework handed in and latest activity.

    A course is left if its latest enrolment row is inactive, also where another row of the
    same time is active. ``submissions`` holds each submission once.
    """
    per_course = enrolments.groupBy("student_id", "course_id").agg(
        F.max(F.struct("created_at", (F.col("active") == 0).alias("left"))).alias("_latest"))
    courses = per_course.groupBy("student_id").agg(
        F.count("*").alias("courses"), F.count_if("_latest.left").alias("courses_left"),
        F.max("_latest.created_at").alias("_enrolled_at"))
    done = submissions.groupBy("student_id").agg(F.count("*").alias("submissions"), F.max("submitted_at").alias("_submitted_at"))
    return students.join(courses, "student_id", "left").join(done, "student_id", "left").select(
        "student_id", "last_name", "city",
        *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("courses", "courses_left", "submissions")),
        F.greatest("_enrolled_at", "_submitted_at").alias("last_activity_at"))


def students_by_city(students: DataFrame, enrolments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per city: students, and how many enrolled, handed in homework or left every course."""
    enrolled = enrolments.groupBy("student_id").agg((F.max("active") == 0).alias("_left"))
    people = students.join(enrolled, "student_id", "left").join(key_marker(submissions, "student_id", "_done"), "student_id", "left")
    cities = people.groupBy("city").agg(
        F.count("*").alias("students"), F.count("_left").alias("enrolled"), F.count("_done").alias("submitters"),
        F.count_if("_left").alias("left_school"))
    return share_of_total(cities, "students", "student_share").select(
        "city", "students", "student_share", "enrolled", ratio(F.col("enrolled"), F.col("students")).alias("enrolled_share"),
        "submitters", ratio(F.col("submitters"), F.col("students")).alias("submitter_share"),
        "left_school", ratio(F.col("left_school"), F.col("enrolled")).alias("left_share"))


def next_subject_paths(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Which subject students take up right after which, how many do and after how many days.

    Enrolments are reduced to one row per student and subject, so a student's rows are no more
    than the subjects taught.
    """
    subjects = courses.where(F.col("subject").isNotNull()).select("course_id", "subject")
    taken = enrolments.join(subjects, "course_id").groupBy("student_id", "subject").agg(F.min("created_at").alias("_at"))
    following = Window.partitionBy("student_id").orderBy("_at", "subject")
    steps = stage_table(taken.select(
        F.col("subject").alias("from_subject"), F.lead("subject").over(following).alias("to_subject"),
        F.datediff(F.lead("_at").over(following).cast("date"), F.col("_at").cast("date")).alias("_days")))
    medians = exact_percentiles(steps.where("to_subject is not null"), "_days", [0.5], ["from_subject", "to_subject"], "cont")
    everyone = steps.groupBy("from_subject").agg(F.count("*").alias("_all"))
    return medians.join(everyone, "from_subject").select(
        "from_subject", "to_subject", F.col("n").alias("students"), ratio(F.col("n"), F.col("_all")).alias("share"),
        F.col("value").alias("median_days"))


def student_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return student_activity_summary(t.students, t.enrolments, t.distinct("homework_done"))


def students_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return students_by_city(t.students, t.enrolments, t.homework_done)


def next_subject_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return next_subject_paths(t.enrolments, t.courses)
