WITH e AS (SELECT DISTINCT * FROM enrolments),
latest AS (
  SELECT student_id, course_id, MAX(created_at) AS created_at FROM e GROUP BY student_id, course_id),
cur AS (
  SELECT l.student_id, l.course_id, MIN(e.active) AS active
  FROM latest l JOIN e ON e.student_id = l.student_id AND e.course_id = l.course_id AND e.created_at = l.created_at
  GROUP BY l.student_id, l.course_id),
s AS (SELECT DISTINCT * FROM homework_done),
linked AS (
  SELECT DISTINCT s.student_id, l.course_id, s.submission_id, s.homework_id
  FROM s JOIN homework_links l ON l.homework_id = s.homework_id WHERE l.course_id IS NOT NULL),
pairs AS (SELECT DISTINCT student_id, course_id FROM enrolments),
total AS (SELECT course_id, COUNT(DISTINCT homework_id) AS homework_total FROM homework_links
          WHERE course_id IS NOT NULL GROUP BY course_id),
done AS (SELECT student_id, course_id, COUNT(DISTINCT homework_id) AS homework_done FROM linked GROUP BY 1, 2)
SELECT p.student_id, p.course_id, COALESCE(t.homework_total, 0) AS homework_total,
       COALESCE(d.homework_done, 0) AS homework_done,
       COALESCE(d.homework_done, 0)::DOUBLE / NULLIF(COALESCE(t.homework_total, 0), 0) AS completion
FROM pairs p LEFT JOIN total t ON t.course_id = p.course_id
LEFT JOIN done d ON d.student_id = p.student_id AND d.course_id = p.course_id
