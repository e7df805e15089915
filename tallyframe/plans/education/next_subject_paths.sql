WITH taken AS (
    SELECT student_id, subject, min(created_at) AS since
    FROM enrolments JOIN courses USING (course_id) WHERE subject IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT subject AS from_subject, lead(subject) OVER w AS to_subject, lead(since) OVER w::DATE - since::DATE AS days
    FROM taken WINDOW w AS (PARTITION BY student_id ORDER BY since, subject)
),
starts AS (SELECT subject, count(*) AS n FROM taken GROUP BY subject)
SELECT from_subject, to_subject, count(*) AS students, count(*) / any_value(n) AS share,
       quantile_cont(days::DOUBLE, 0.5) AS median_days
FROM steps JOIN starts ON subject = from_subject
WHERE to_subject IS NOT NULL
GROUP BY from_subject, to_subject
