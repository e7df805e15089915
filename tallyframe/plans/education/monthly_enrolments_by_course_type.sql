WITH e AS (SELECT DISTINCT * FROM enrolments)
SELECT date_trunc('month', e.created_at)::DATE AS month, c.course_type, COUNT(*) AS enrolments,
       COUNT(DISTINCT e.student_id) AS students, COUNT(*) FILTER (WHERE e.active = 0) AS left_course
FROM e LEFT JOIN courses c ON c.course_id = e.course_id
GROUP BY 1, 2
