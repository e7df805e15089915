"""Online school: course catalogue, student directory, homework and enrolment marts.

Facts (enrolments, submissions) are counted per (student, course) before they meet each
other or the catalogue, so joins see one row per pair rather than the raw fan-out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions import calendar_months, full_month_field, iso_week_monday, month_start, normalise_name, parse_iso_date, ratio
from ...operators import attach_child_count, numeric_profile
from ...sources import Tables, read_written, write_table

CATALOG_COLUMNS = ["id_course", "course", "subject", "type_subjects", "course_type", "date_start_courses"]
DIRECTORY_COLUMNS = ["id_user", "last_name_user", "city"]


def _as_of(as_of: str | dt.date | None) -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def course_catalog(courses: DataFrame) -> DataFrame:
    """Every course with its subject, subject type, course type and start date."""
    return courses.select(F.col("course_id").alias("id_course"), F.col("name").alias("course"), "subject",
                          F.col("subject_type").alias("type_subjects"), "course_type",
                          parse_iso_date(F.col("starts_at")).alias("date_start_courses"))


def student_directory(students: DataFrame) -> DataFrame:
    """Every student with surname and city, text unchanged."""
    return students.select(F.col("student_id").alias("id_user"), F.col("last_name").alias("last_name_user"), "city")


def homework_by_course(submissions: DataFrame, links: DataFrame) -> DataFrame:
    """Each submission once per link row of its homework (NULL course when unlinked)."""
    return submissions.select("submission_id", "student_id", "homework_id") \
        .join(links.select("homework_id", "course_id"), "homework_id", "left") \
        .select(F.col("submission_id").alias("id"), F.col("student_id").alias("user_id"), "course_id")


def enrolment_mart(enrolments: DataFrame, courses: DataFrame, students: DataFrame, submissions: DataFrame,
                   links: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Distinct enrolments with course, student, status, join date, months enrolled and
    the homework count of the (student, course) pair.

    The count multiplies the pair's enrolment rows by its linked submissions, which is
    what joining every enrolment row to every linked submission row would count; both
    factors are computed as per-pair aggregates instead of materialising that product.
    """
    catalog = course_catalog(courses)
    directory = student_directory(students)
    pair = ["student_id", "course_id"]
    linked = submissions.select("student_id", "homework_id").join(
        links.where(F.col("course_id").isNotNull()).select("homework_id", "course_id"), "homework_id")
    joined_date = F.col("created_at").cast("date")
    rows = attach_child_count(enrolments, linked, pair, "_done", fanout=True).select(
        "student_id", "course_id", "active", joined_date.alias("date_join_user"), "_done").distinct()
    mart = rows.join(catalog, rows.course_id == catalog.id_course, "left") \
        .join(directory, rows.student_id == directory.id_user, "left")
    known = F.col("id_course").isNotNull() & F.col("id_user").isNotNull()
    count = F.when(known, F.col("_done")).otherwise(F.lit(0))
    a = _as_of(as_of)
    return mart.select(*CATALOG_COLUMNS, *DIRECTORY_COLUMNS, "active", "date_join_user",
                       full_month_field(F.col("date_join_user"), a).alias("quantity_full_months"),
                       count.cast("long").alias("count_done_homework")).distinct()


def enrolment_tenure(enrolments: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Completed calendar months from each distinct enrolment to ``as_of``."""
    a = _as_of(as_of)
    return enrolments.select("student_id", "course_id", "created_at").distinct().select(
        "student_id", "course_id", "created_at",
        calendar_months(F.col("created_at"), a).alias("months_total"),
        full_month_field(F.col("created_at"), a).alias("quantity_full_months"))


def enrolments_current(enrolments: DataFrame) -> DataFrame:
    """Latest state per (student, course): the active flag of the latest enrolment (0 on a
    tie with different flags), its time, the first time and distinct enrolment times."""
    latest = F.max(F.struct(F.col("created_at"), (-F.col("active")).alias("neg_active")))
    out = enrolments.groupBy("student_id", "course_id").agg(
        latest.alias("_latest"), F.min("created_at").alias("first_created_at"),
        F.count_distinct("created_at").alias("enrolments"))
    return out.select("student_id", "course_id", (-F.col("_latest.neg_active")).cast("int").alias("active"),
                      F.col("_latest.created_at").alias("created_at"), "first_created_at", "enrolments")


def _linked_pairs(submissions: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct (student, course, submission, homework) of submissions whose homework links
    to a course."""
    return submissions.select("submission_id", "student_id", "homework_id").join(
        links.where(F.col("course_id").isNotNull()).select("homework_id", "course_id").distinct(), "homework_id") \
        .select("student_id", "course_id", "submission_id", "homework_id").distinct()


def course_engagement(courses: DataFrame, enrolments: DataFrame, submissions: DataFrame, links: DataFrame) -> DataFrame:
    """Per course: enrolled students, dropouts, submitters, submissions and their shares."""
    current = enrolments_current(enrolments)
    per_course = current.groupBy("course_id").agg(F.count("*").alias("students"),
                                                  F.count_if(F.col("active") == 0).alias("dropped"))
    linked = _linked_pairs(submissions, links).join(current.select("student_id", "course_id"), ["student_id", "course_id"])
    work = linked.groupBy("course_id").agg(F.count_distinct("student_id").alias("submitters"),
                                           F.count_distinct("submission_id").alias("submissions"))
    out = courses.select("course_id").join(per_course, "course_id", "left").join(work, "course_id", "left") \
        .fillna(0, ["students", "dropped", "submitters", "submissions"])
    return out.select("course_id", "students", "dropped", "submitters", "submissions",
                      ratio(F.col("dropped"), F.col("students")).alias("dropout_share"),
                      ratio(F.col("submitters"), F.col("students")).alias("submit_share"),
                      ratio(F.col("submissions"), F.col("students")).alias("submissions_per_student"))


def student_course_progress(enrolments: DataFrame, submissions: DataFrame, links: DataFrame) -> DataFrame:
    """Per enrolled (student, course): homework available, done and the completion share."""
    pairs = enrolments.select("student_id", "course_id").distinct()
    total = links.where(F.col("course_id").isNotNull()).groupBy("course_id") \
        .agg(F.count_distinct("homework_id").alias("homework_total"))
    done = _linked_pairs(submissions, links).groupBy("student_id", "course_id") \
        .agg(F.count_distinct("homework_id").alias("homework_done"))
    out = pairs.join(total, "course_id", "left").join(done, ["student_id", "course_id"], "left") \
        .fillna(0, ["homework_total", "homework_done"])
    return out.select("student_id", "course_id", "homework_total", "homework_done",
                      ratio(F.col("homework_done"), F.col("homework_total")).alias("completion"))


def course_completion_funnel(enrolments: DataFrame, submissions: DataFrame, links: DataFrame) -> DataFrame:
    """Per course with enrolments: homework available, students enrolled, and those who
    submitted any, at least half and all of the course's homework.

    Built on the per-(student, course) progress, so each stage counts distinct
    homework linked to the course; a course without homework has nobody at half or all.
    """
    progress = student_course_progress(enrolments, submissions, links)
    total, done = F.col("homework_total"), F.col("homework_done")
    return progress.groupBy("course_id").agg(
        F.max(total).alias("homework_available"), F.count("*").alias("enrolled"),
        F.count_if(done > 0).alias("submitted_any"),
        F.count_if((total > 0) & (done * 2 >= total)).alias("submitted_half"),
        F.count_if((total > 0) & (done >= total)).alias("submitted_all"))


def monthly_enrolments_by_course_type(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    rows = enrolments.distinct().join(courses.select("course_id", "course_type"), "course_id", "left")
    return rows.groupBy(month_start(F.col("created_at")).alias("month"), "course_type").agg(
        F.count("*").alias("enrolments"), F.count_distinct("student_id").alias("students"),
        F.count_if(F.col("active") == 0).alias("left_course"))


def homework_weekly_activity(submissions: DataFrame) -> DataFrame:
    return submissions.groupBy(iso_week_monday(F.col("submitted_at")).alias("week")).agg(
        F.count_distinct("submission_id").alias("submissions"), F.count_distinct("student_id").alias("students"),
        F.count_distinct("homework_id").alias("homeworks"))


def submissions_before_enrolment(submissions: DataFrame, links: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Submissions made before the student's first enrolment in the homework's course."""
    first = enrolments.groupBy("student_id", "course_id").agg(F.min("created_at").alias("first_enrolled_at"))
    pairs = submissions.select("submission_id", "student_id", "homework_id", "submitted_at").join(
        links.where(F.col("course_id").isNotNull()).select("homework_id", "course_id").distinct(), "homework_id")
    out = pairs.join(first, ["student_id", "course_id"]).where(F.col("submitted_at") < F.col("first_enrolled_at"))
    return out.select("submission_id", "course_id", "student_id", "submitted_at", "first_enrolled_at")


def time_to_first_homework(enrolments: DataFrame, submissions: DataFrame, links: DataFrame) -> DataFrame:
    """Per enrolled course: students enrolled, students who submitted homework of the
    course at or after their first enrolment in it, and the exact interpolated median and
    the mean of whole calendar days from that first enrolment to the first such submission.

    Enrolments are reduced to one first date per (student, course) before submissions
    meet them, and the median comes from days counted per (course, days), so the course
    holding a large share of the students is never gathered into one task. The first
    enrolment and the first submission are minima, which repeated rows cannot change.
    """
    first = enrolments.groupBy("student_id", "course_id").agg(F.min("created_at").alias("_enrolled_at"))
    linked = submissions.select("student_id", "homework_id", "submitted_at").join(
        links.where(F.col("course_id").isNotNull()).select("homework_id", "course_id").distinct(), "homework_id")
    done = linked.join(first, ["student_id", "course_id"]).where(F.col("submitted_at") >= F.col("_enrolled_at")) \
        .groupBy("student_id", "course_id", "_enrolled_at").agg(F.min("submitted_at").alias("_done_at"))
    days = done.select("course_id", F.datediff(F.col("_done_at").cast("date"), F.col("_enrolled_at").cast("date"))
                       .alias("days"))
    profile = numeric_profile(days, "days", by=["course_id"], percentiles=[0.5], names=["median_days"])
    enrolled = first.groupBy("course_id").agg(F.count("*").alias("enrolled_students"))
    out = enrolled.join(profile.select("course_id", F.col("count").alias("submitting_students"), "median_days",
                                       F.col("mean").alias("avg_days")), "course_id", "left")
    return out.select("course_id", "enrolled_students",
                      F.coalesce("submitting_students", F.lit(0)).alias("submitting_students"),
                      F.col("median_days").cast("double").alias("median_days"), "avg_days")


def student_surname_groups(students: DataFrame) -> DataFrame:
    """Groups of two or more students sharing a normalised surname and a city."""
    named = students.withColumn("norm_name", normalise_name(F.col("last_name"))).where(F.col("norm_name").isNotNull())
    out = named.groupBy("norm_name", "city").agg(F.count("*").alias("students"),
                                                 F.count_distinct("last_name").alias("spellings"))
    return out.where(F.col("students") >= 2)


def approx_distinct_students_by_course(enrolments: DataFrame, submissions: DataFrame, links: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """Per enrolled course id: HyperLogLog++ estimates of distinct enrolled students and of
    distinct students submitting homework linked to the course."""
    enrolled = enrolments.groupBy("course_id").agg(F.approx_count_distinct("student_id", rsd).alias("approx_enrolled"))
    linked = submissions.select("student_id", "homework_id").join(
        links.where(F.col("course_id").isNotNull()).select("homework_id", "course_id").distinct(), "homework_id")
    submitters = linked.groupBy("course_id").agg(F.approx_count_distinct("student_id", rsd).alias("approx_submitters"))
    return enrolled.join(submitters, "course_id", "left").fillna(0, ["approx_submitters"])


# --- jobs over a data folder -------------------------------------------------------------

def _t(spark, data_dir):
    return Tables(spark, data_dir)


def course_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The course catalogue, written as a table."""
    path = write_table(course_catalog(_t(spark, data_dir).courses), "edu_course_catalog")
    return read_written(spark, path, CATALOG_COLUMNS)


def student_directory_job(spark, data_dir):
    return student_directory(_t(spark, data_dir).students)


def homework_by_course_job(spark, data_dir):
    t = _t(spark, data_dir)
    return homework_by_course(t.distinct("homework_done"), t.homework_links)


def enrolment_mart_job(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """The enrolment mart as of ``as_of`` (default today), written as a table."""
    t = _t(spark, data_dir)
    mart = enrolment_mart(t.enrolments, t.courses, t.students, t.distinct("homework_done"), t.homework_links, as_of)
    path = write_table(mart, "edu_enrolment_mart")
    return read_written(spark, path, mart.columns)


def enrolment_tenure_job(spark, data_dir, as_of=None):
    return enrolment_tenure(_t(spark, data_dir).enrolments, as_of)


def course_engagement_job(spark, data_dir):
    t = _t(spark, data_dir)
    return course_engagement(t.courses, t.enrolments.distinct(), t.distinct("homework_done"), t.homework_links)


def student_course_progress_job(spark, data_dir):
    t = _t(spark, data_dir)
    return student_course_progress(t.enrolments, t.distinct("homework_done"), t.homework_links)


def course_completion_funnel_job(spark, data_dir):
    t = _t(spark, data_dir)
    return course_completion_funnel(t.enrolments, t.distinct("homework_done"), t.homework_links)


def monthly_enrolments_by_course_type_job(spark, data_dir):
    t = _t(spark, data_dir)
    return monthly_enrolments_by_course_type(t.enrolments, t.courses)


def homework_weekly_activity_job(spark, data_dir):
    return homework_weekly_activity(_t(spark, data_dir).distinct("homework_done"))


def submissions_before_enrolment_job(spark, data_dir):
    t = _t(spark, data_dir)
    return submissions_before_enrolment(t.distinct("homework_done"), t.homework_links, t.enrolments)


def time_to_first_homework_job(spark, data_dir):
    t = _t(spark, data_dir)
    return time_to_first_homework(t.enrolments, t.homework_done, t.homework_links)


def student_surname_groups_job(spark, data_dir):
    return student_surname_groups(_t(spark, data_dir).students)


def approx_distinct_students_by_course_job(spark, data_dir):
    t = _t(spark, data_dir)
    return approx_distinct_students_by_course(t.enrolments, t.distinct("homework_done"), t.homework_links)
