WITH l AS (SELECT DISTINCT * FROM listings),
r AS (
  SELECT CASE WHEN f.city_id = '6X8I' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END AS name_city, t.city,
         l.last_price::DOUBLE / f.total_area AS ppm, f.total_area
  FROM l JOIN flats f ON f.flat_id = l.flat_id
  LEFT JOIN towns t ON t.city_id = f.city_id
  WHERE f.total_area <> 0 AND l.last_price IS NOT NULL),
g AS (
  SELECT name_city, city,
         CASE WHEN ppm < 50000 THEN 'under 50k' WHEN ppm < 75000 THEN '50k to 75k'
              WHEN ppm < 100000 THEN '75k to 100k' WHEN ppm < 150000 THEN '100k to 150k'
              ELSE '150k and more' END AS price_band,
         COUNT(*) AS listings, AVG(ppm) AS avg_unit_price, AVG(total_area) AS avg_area
  FROM r GROUP BY 1, 2, 3)
SELECT name_city, city, price_band, listings,
       listings::DOUBLE / SUM(listings) OVER (PARTITION BY name_city, city) AS share_of_town,
       avg_unit_price, avg_area
FROM g
