WITH c AS (
  SELECT s.student_id, l.course_id, COUNT(*) AS submissions
  FROM (SELECT DISTINCT * FROM homework_done) s JOIN homework_links l ON l.homework_id = s.homework_id
  GROUP BY 1, 2)
SELECT e.student_id, e.course_id, e.created_at, c.submissions
FROM enrolments e LEFT JOIN c ON c.student_id = e.student_id AND c.course_id = e.course_id
