WITH n AS (
  SELECT lower(nfc_normalize(trim(regexp_replace(last_name, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')))) AS norm_name,
         city, last_name
  FROM students)
SELECT norm_name, city, COUNT(*) AS students, COUNT(DISTINCT last_name) AS spellings
FROM n
WHERE norm_name IS NOT NULL AND norm_name <> ''
GROUP BY norm_name, city
HAVING COUNT(*) >= 2
