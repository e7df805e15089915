SELECT student_id, course_id, created_at,
       age(DATE '2025-07-01', created_at::DATE) > INTERVAL 1 MONTH AS over_a_month FROM enrolments
