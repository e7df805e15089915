WITH s AS (
  SELECT 'total_area' AS column_name, total_area::DOUBLE AS v, 10.0 AS lo, 500.0 AS hi FROM flats
  UNION ALL SELECT 'rooms', rooms::DOUBLE, 0.0, 12.0 FROM flats
  UNION ALL SELECT 'balcony', balcony::DOUBLE, 0.0, 6.0 FROM flats
  UNION ALL SELECT 'ceiling_height', ceiling_height::DOUBLE, 2.0, 6.0 FROM flats)
SELECT column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE v IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE v = 0) AS zeros, COUNT(*) FILTER (WHERE v < lo) AS below,
       COUNT(*) FILTER (WHERE v > hi) AS above, MIN(v) AS min_value, MAX(v) AS max_value
FROM s GROUP BY column_name
