WITH per_course AS (
    SELECT student_id, course_id, max(created_at) AS latest, min(active) FILTER (newest) AS active
    FROM (SELECT *, created_at = max(created_at) OVER (PARTITION BY student_id, course_id) AS newest FROM enrolments)
    GROUP BY student_id, course_id
),
taken AS (
    SELECT student_id, count(*) AS courses, count(*) FILTER (active = 0) AS courses_left, max(latest) AS latest
    FROM per_course GROUP BY student_id
),
done AS (
    SELECT student_id, count(DISTINCT submission_id) AS submissions, max(submitted_at) AS latest
    FROM homework_done GROUP BY student_id
)
SELECT s.student_id, last_name, city, coalesce(courses, 0) AS courses, coalesce(courses_left, 0) AS courses_left,
       coalesce(submissions, 0) AS submissions, greatest(t.latest, d.latest) AS last_activity_at
FROM students s LEFT JOIN taken t USING (student_id) LEFT JOIN done d USING (student_id)
