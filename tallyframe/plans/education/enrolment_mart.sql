WITH catalog AS (
  SELECT course_id AS id_course, name AS course, subject, subject_type AS type_subjects, course_type,
         try_strptime(starts_at, '%Y-%m-%d %H:%M:%S')::DATE AS date_start_courses FROM courses),
directory AS (SELECT student_id AS id_user, last_name AS last_name_user, city FROM students),
hw AS (
  SELECT s.student_id AS user_id, l.course_id, s.submission_id
  FROM (SELECT DISTINCT * FROM homework_done) s JOIN homework_links l ON l.homework_id = s.homework_id),
m AS (
  SELECT e.*, e.created_at::DATE AS j, DATE '2025-07-01' AS a,
         12 * (year(DATE '2025-07-01') - year(e.created_at)) + month(DATE '2025-07-01') - month(e.created_at)
           - CASE WHEN day(DATE '2025-07-01') < day(e.created_at) THEN 1 ELSE 0 END AS months
  FROM enrolments e),
joined AS (
  SELECT c.*, d.*, m.active, m.j AS date_join_user,
         CASE WHEN m.months > 1 OR (m.months = 1 AND day(m.j) <> day(m.a)) THEN m.months % 12 ELSE 0 END::INTEGER
           AS quantity_full_months,
         COUNT(hw.submission_id) OVER (PARTITION BY m.student_id, m.course_id) AS cnt,
         c.id_course IS NOT NULL AND d.id_user IS NOT NULL AS known
  FROM m
  LEFT JOIN catalog c ON c.id_course = m.course_id
  LEFT JOIN directory d ON d.id_user = m.student_id
  LEFT JOIN hw ON hw.user_id = m.student_id AND hw.course_id = c.id_course AND d.id_user IS NOT NULL)
SELECT DISTINCT id_course, course, subject, type_subjects, course_type, date_start_courses,
       id_user, last_name_user, city, active, date_join_user, quantity_full_months,
       CASE WHEN known THEN cnt ELSE 0 END AS count_done_homework
FROM joined
