SELECT 'purchases.player_id->players' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.player_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE c.player_id IS NOT NULL AND c.player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT c.player_id) FILTER (WHERE c.player_id IS NOT NULL AND c.player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)) AS orphan_keys
FROM purchases c
UNION ALL
SELECT 'purchases.item_code->game_items' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.item_code IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE c.item_code IS NOT NULL AND c.item_code NOT IN (SELECT item_code FROM game_items WHERE item_code IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT c.item_code) FILTER (WHERE c.item_code IS NOT NULL AND c.item_code NOT IN (SELECT item_code FROM game_items WHERE item_code IS NOT NULL)) AS orphan_keys
FROM purchases c
UNION ALL
SELECT 'players.race_id->races' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.race_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE c.race_id IS NOT NULL AND c.race_id NOT IN (SELECT race_id FROM races WHERE race_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT c.race_id) FILTER (WHERE c.race_id IS NOT NULL AND c.race_id NOT IN (SELECT race_id FROM races WHERE race_id IS NOT NULL)) AS orphan_keys
FROM players c
UNION ALL
SELECT 'enrolments.student_id->students' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.student_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE c.student_id IS NOT NULL AND c.student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT c.student_id) FILTER (WHERE c.student_id IS NOT NULL AND c.student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)) AS orphan_keys
FROM enrolments c
UNION ALL
SELECT 'enrolments.course_id->courses' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.course_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE c.course_id IS NOT NULL AND c.course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT c.course_id) FILTER (WHERE c.course_id IS NOT NULL AND c.course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)) AS orphan_keys
FROM enrolments c
UNION ALL
SELECT 'homework_done.student_id->students' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.student_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE c.student_id IS NOT NULL AND c.student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT c.student_id) FILTER (WHERE c.student_id IS NOT NULL AND c.student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)) AS orphan_keys
FROM homework_done c
UNION ALL
SELECT 'homework_done.homework_id->homework_links' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.homework_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE c.homework_id IS NOT NULL AND c.homework_id NOT IN (SELECT homework_id FROM homework_links WHERE homework_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT c.homework_id) FILTER (WHERE c.homework_id IS NOT NULL AND c.homework_id NOT IN (SELECT homework_id FROM homework_links WHERE homework_id IS NOT NULL)) AS orphan_keys
FROM homework_done c
UNION ALL
SELECT 'homework_links.course_id->courses' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.course_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE c.course_id IS NOT NULL AND c.course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT c.course_id) FILTER (WHERE c.course_id IS NOT NULL AND c.course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)) AS orphan_keys
FROM homework_links c
UNION ALL
SELECT 'flats.city_id->towns' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.city_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE c.city_id IS NOT NULL AND c.city_id NOT IN (SELECT city_id FROM towns WHERE city_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT c.city_id) FILTER (WHERE c.city_id IS NOT NULL AND c.city_id NOT IN (SELECT city_id FROM towns WHERE city_id IS NOT NULL)) AS orphan_keys
FROM flats c
UNION ALL
SELECT 'listings.flat_id->flats' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.flat_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE c.flat_id IS NOT NULL AND c.flat_id NOT IN (SELECT flat_id FROM flats WHERE flat_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT c.flat_id) FILTER (WHERE c.flat_id IS NOT NULL AND c.flat_id NOT IN (SELECT flat_id FROM flats WHERE flat_id IS NOT NULL)) AS orphan_keys
FROM listings c
