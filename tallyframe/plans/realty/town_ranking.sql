WITH b AS (
  SELECT percentile_disc(0.99) WITHIN GROUP (ORDER BY total_area) AS a99,
         percentile_disc(0.99) WITHIN GROUP (ORDER BY rooms) AS r99,
         percentile_disc(0.99) WITHIN GROUP (ORDER BY balcony) AS b99,
         percentile_disc(0.99) WITHIN GROUP (ORDER BY ceiling_height) AS c99,
         percentile_disc(0.01) WITHIN GROUP (ORDER BY ceiling_height) AS c01
  FROM flats),
trimmed AS (
  SELECT f.* FROM flats f, b
  WHERE f.total_area < b.a99 AND f.rooms < b.r99 AND f.balcony < b.b99
    AND f.ceiling_height < b.c99 AND f.ceiling_height > b.c01),
l AS (SELECT DISTINCT * FROM listings),
r AS (
  SELECT tw.city, l.days_exposition, t.total_area,
         CASE WHEN t.total_area <> 0 THEN l.last_price::DOUBLE / t.total_area END AS ppm
  FROM trimmed t JOIN l ON l.flat_id = t.flat_id LEFT JOIN towns tw ON tw.city_id = t.city_id
  WHERE l.first_day_exposition BETWEEN DATE '2015-01-01' AND DATE '2018-12-31'
    AND t.city_id IS NOT NULL AND t.city_id <> '6X8I' AND l.days_exposition IS NOT NULL),
g AS (
  SELECT city, COUNT(*) AS count_ads, CASE WHEN city IS NULL THEN 0.0 ELSE 1.0 END::DOUBLE AS prec_end_ads,
         AVG(ppm) AS avg_price, AVG(total_area) AS avg_area, AVG(days_exposition) AS avg_days_exposition
  FROM r GROUP BY city HAVING COUNT(*) >= 20)
SELECT *, NTILE(4) OVER (ORDER BY avg_days_exposition, city NULLS LAST)::INTEGER AS rank FROM g
