WITH l AS (SELECT DISTINCT * FROM listings),
p AS (
  SELECT CASE WHEN f.total_area <> 0 THEN l.last_price::DOUBLE / f.total_area END AS ppm
  FROM flats f LEFT JOIN l ON l.flat_id = f.flat_id)
SELECT MIN(ppm) AS min_price, MAX(ppm) AS max_price,
       ROUND(AVG(ppm)::DECIMAL(38, 10), 2)::DOUBLE AS avg_price,
       quantile_cont(ppm, 0.5) AS mediana
FROM p
