WITH m AS (
  SELECT *, 12 * (2025 - year(created_at)) + 7 - month(created_at) - CASE WHEN 1 < day(created_at) THEN 1 ELSE 0 END AS months
  FROM enrolments)
SELECT student_id, course_id, created_at,
       CASE WHEN months > 1 OR (months = 1 AND day(created_at) <> 1) THEN months % 12 ELSE 0 END::INTEGER AS month_field
FROM m
