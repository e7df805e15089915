WITH s AS (SELECT DISTINCT * FROM homework_done),
pairs AS (
  SELECT DISTINCT s.submission_id, l.course_id, s.student_id, s.submitted_at
  FROM s JOIN homework_links l ON l.homework_id = s.homework_id WHERE l.course_id IS NOT NULL),
first AS (SELECT student_id, course_id, MIN(created_at) AS first_enrolled_at FROM enrolments GROUP BY 1, 2)
SELECT p.submission_id, p.course_id, p.student_id, p.submitted_at, f.first_enrolled_at
FROM pairs p JOIN first f ON f.student_id = p.student_id AND f.course_id = p.course_id
WHERE p.submitted_at < f.first_enrolled_at
