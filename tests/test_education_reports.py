from functools import partial

import pytest

from tallyframe.plans import education
from tallyframe.plans.education import students
from tallyframe.plans.sql import reference_sql

from .conftest import data_dir
from .oracle import assert_same

CHECK_DATE = "2025-07-01"

JOBS = {
    "course_catalog": education.course_catalog_job,
    "student_directory": education.student_directory_job,
    "homework_by_course": education.homework_by_course_job,
    "enrolment_mart": partial(education.enrolment_mart_job, as_of=CHECK_DATE),
    "enrolment_tenure": partial(education.enrolment_tenure_job, as_of=CHECK_DATE),
    "enrolments_current": education.enrolments_current_job if hasattr(education, "enrolments_current_job")
    else (lambda spark, folder: education.enrolments_current(education.Tables(spark, folder).enrolments)),
    "course_engagement": education.course_engagement_job,
    "student_course_progress": education.student_course_progress_job,
    "course_completion_funnel": education.course_completion_funnel_job,
    "monthly_enrolments_by_course_type": education.monthly_enrolments_by_course_type_job,
    "homework_weekly_activity": education.homework_weekly_activity_job,
    "submissions_before_enrolment": education.submissions_before_enrolment_job,
    "time_to_first_homework": education.time_to_first_homework_job,
    "student_surname_groups": education.student_surname_groups_job,
    "student_activity_summary": students.student_activity_summary_job,
    "students_by_city": students.students_by_city_job,
    "next_subject_paths": students.next_subject_paths_job,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(JOBS[name](spark, folder), reference_sql("education", name), folder)
