WITH first AS (SELECT student_id, course_id, min(created_at) AS enrolled_at FROM enrolments GROUP BY 1, 2),
done AS (SELECT d.student_id, l.course_id, d.submitted_at FROM homework_done d JOIN homework_links l USING (homework_id))
SELECT student_id, course_id, enrolled_at, enrolled_at + INTERVAL 336 HOUR AS silent_at
FROM first f
WHERE course_id IN (SELECT course_id FROM homework_links)
  AND enrolled_at + INTERVAL 336 HOUR <= (SELECT max(submitted_at) FROM homework_done)
  AND NOT EXISTS (SELECT 1 FROM done d WHERE d.student_id = f.student_id AND d.course_id = f.course_id
                  AND d.submitted_at BETWEEN f.enrolled_at AND f.enrolled_at + INTERVAL 336 HOUR)
