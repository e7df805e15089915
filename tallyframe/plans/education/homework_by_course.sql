WITH s AS (SELECT DISTINCT * FROM homework_done)
SELECT s.submission_id AS id, s.student_id AS user_id, l.course_id
FROM s LEFT JOIN homework_links l ON l.homework_id = s.homework_id
