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
pc AS (SELECT course_id, COUNT(*) AS students, COUNT(*) FILTER (WHERE active = 0) AS dropped FROM cur GROUP BY course_id),
w AS (
  SELECT k.course_id, COUNT(DISTINCT k.student_id) AS submitters, COUNT(DISTINCT k.submission_id) AS submissions
  FROM linked k JOIN cur c ON c.student_id = k.student_id AND c.course_id = k.course_id GROUP BY k.course_id)
SELECT c.course_id, COALESCE(pc.students, 0) AS students, COALESCE(pc.dropped, 0) AS dropped,
       COALESCE(w.submitters, 0) AS submitters, COALESCE(w.submissions, 0) AS submissions,
       pc.dropped::DOUBLE / NULLIF(pc.students, 0) AS dropout_share,
       COALESCE(w.submitters, 0)::DOUBLE / NULLIF(pc.students, 0) AS submit_share,
       COALESCE(w.submissions, 0)::DOUBLE / NULLIF(pc.students, 0) AS submissions_per_student
FROM courses c LEFT JOIN pc ON pc.course_id = c.course_id LEFT JOIN w ON w.course_id = c.course_id
