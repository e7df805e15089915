SELECT student_id, course_id, created_at, (CURRENT_DATE - created_at::DATE)::INTEGER AS age_days
FROM enrolments
