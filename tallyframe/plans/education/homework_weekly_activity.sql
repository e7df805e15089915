WITH s AS (SELECT DISTINCT * FROM homework_done)
SELECT date_trunc('week', submitted_at)::DATE AS week, COUNT(DISTINCT submission_id) AS submissions,
       COUNT(DISTINCT student_id) AS students, COUNT(DISTINCT homework_id) AS homeworks
FROM s GROUP BY 1
