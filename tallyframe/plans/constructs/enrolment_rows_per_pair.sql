SELECT student_id, course_id, created_at,
       COUNT(created_at) OVER (PARTITION BY student_id, course_id) AS pair_rows FROM enrolments
