WITH s AS (SELECT DISTINCT * FROM homework_done),
linked AS (
  SELECT DISTINCT s.student_id, l.course_id, s.homework_id
  FROM s JOIN homework_links l ON l.homework_id = s.homework_id WHERE l.course_id IS NOT NULL),
pairs AS (SELECT DISTINCT student_id, course_id FROM enrolments),
total AS (SELECT course_id, COUNT(DISTINCT homework_id) AS homework_total FROM homework_links
          WHERE course_id IS NOT NULL GROUP BY course_id),
done AS (SELECT student_id, course_id, COUNT(DISTINCT homework_id) AS homework_done FROM linked GROUP BY 1, 2),
progress AS (
  SELECT p.course_id, COALESCE(t.homework_total, 0) AS total, COALESCE(d.homework_done, 0) AS done
  FROM pairs p LEFT JOIN total t ON t.course_id = p.course_id
  LEFT JOIN done d ON d.student_id = p.student_id AND d.course_id = p.course_id)
SELECT course_id, MAX(total) AS homework_available, COUNT(*) AS enrolled,
       COUNT(*) FILTER (WHERE done > 0) AS submitted_any,
       COUNT(*) FILTER (WHERE total > 0 AND done * 2 >= total) AS submitted_half,
       COUNT(*) FILTER (WHERE total > 0 AND done >= total) AS submitted_all
FROM progress
GROUP BY course_id
