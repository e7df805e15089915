WITH first AS (SELECT student_id, course_id, MIN(created_at) AS enrolled_at FROM enrolments GROUP BY 1, 2),
l AS (SELECT DISTINCT homework_id, course_id FROM homework_links WHERE course_id IS NOT NULL),
done AS (
  SELECT f.student_id, f.course_id, f.enrolled_at, MIN(s.submitted_at) AS done_at
  FROM homework_done s
  JOIN l ON l.homework_id = s.homework_id
  JOIN first f ON f.student_id = s.student_id AND f.course_id = l.course_id
  WHERE s.submitted_at >= f.enrolled_at
  GROUP BY 1, 2, 3),
d AS (SELECT course_id, date_diff('day', enrolled_at::DATE, done_at::DATE) AS days FROM done),
per AS (
  SELECT course_id, COUNT(*) AS submitting_students,
         percentile_cont(0.5) WITHIN GROUP (ORDER BY days) AS median_days, AVG(days) AS avg_days
  FROM d GROUP BY 1),
enr AS (SELECT course_id, COUNT(*) AS enrolled_students FROM first GROUP BY 1)
SELECT e.course_id, e.enrolled_students, COALESCE(p.submitting_students, 0) AS submitting_students,
       p.median_days::DOUBLE AS median_days, p.avg_days
FROM enr e LEFT JOIN per p ON p.course_id = e.course_id
