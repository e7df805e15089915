WITH e AS (SELECT DISTINCT student_id, course_id, created_at FROM enrolments),
m AS (
  SELECT *, (12 * (year(DATE '2025-07-01') - year(created_at)) + month(DATE '2025-07-01') - month(created_at)
             - CASE WHEN day(DATE '2025-07-01') < day(created_at) THEN 1 ELSE 0 END)::INTEGER AS months_total
  FROM e)
SELECT student_id, course_id, created_at, months_total,
       CASE WHEN months_total > 1 OR (months_total = 1 AND day(created_at) <> day(DATE '2025-07-01')) THEN months_total % 12
            ELSE 0 END::INTEGER AS quantity_full_months
FROM m
