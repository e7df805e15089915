WITH d AS (SELECT purchased_at::DATE AS day, COUNT(*) AS purchases FROM purchases GROUP BY 1),
c AS (SELECT try_strptime(starts_at, '%Y-%m-%d %H:%M:%S')::DATE AS day, COUNT(*) AS course_starts FROM courses GROUP BY 1)
SELECT COALESCE(d.day, c.day) AS day, d.purchases, c.course_starts
FROM d FULL OUTER JOIN c ON c.day = d.day
