WITH g AS (
  SELECT student_id, course_id, MAX(created_at) AS created_at, MIN(created_at) AS first_created_at,
         COUNT(DISTINCT created_at) AS enrolments
  FROM enrolments GROUP BY student_id, course_id)
SELECT g.student_id, g.course_id,
       (SELECT MIN(e.active) FROM enrolments e
        WHERE e.student_id = g.student_id AND e.course_id = g.course_id AND e.created_at = g.created_at)::INTEGER AS active,
       g.created_at, g.first_created_at, g.enrolments
FROM g
