SELECT student_id AS id_user, last_name AS last_name_user, city FROM students
