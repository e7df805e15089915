WITH flags AS (
    SELECT city,
           student_id IN (SELECT student_id FROM enrolments) AS enrolled,
           student_id IN (SELECT student_id FROM homework_done) AS submitted,
           student_id IN (SELECT student_id FROM enrolments WHERE active <> 0) AS stays
    FROM students
)
SELECT city, count(*) AS students, count(*) / (SELECT count(*) FROM students) AS student_share,
       count(*) FILTER (enrolled) AS enrolled, count(*) FILTER (enrolled) / count(*) AS enrolled_share,
       count(*) FILTER (submitted) AS submitters, count(*) FILTER (submitted) / count(*) AS submitter_share,
       count(*) FILTER (enrolled AND NOT stays) AS left_school,
       count(*) FILTER (enrolled AND NOT stays) / nullif(count(*) FILTER (enrolled), 0) AS left_share
FROM flags GROUP BY city
