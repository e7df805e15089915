SELECT course_id AS id_course, name AS course, subject, subject_type AS type_subjects, course_type,
       try_strptime(starts_at, '%Y-%m-%d %H:%M:%S')::DATE AS date_start_courses
FROM courses
