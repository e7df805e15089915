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
  SELECT l.first_day_exposition AS d,
         l.first_day_exposition + CAST(FLOOR(l.days_exposition) AS INTEGER) AS e,
         CASE WHEN t.total_area <> 0 THEN l.last_price::DOUBLE / t.total_area END AS ppm, t.total_area
  FROM trimmed t JOIN l ON l.flat_id = t.flat_id
  WHERE l.first_day_exposition BETWEEN DATE '2015-01-01' AND DATE '2018-12-31'),
o AS (SELECT month(d) AS month, COUNT(*) AS count_ads, AVG(ppm) AS avg_price, AVG(total_area) AS avg_area FROM r GROUP BY 1),
c AS (SELECT month(e) AS month, COUNT(*) AS count_end_ads FROM r WHERE e IS NOT NULL GROUP BY 1)
SELECT o.month::INTEGER AS month, o.count_ads, c.count_end_ads,
       ROUND((o.count_ads::DOUBLE / c.count_end_ads)::DECIMAL(38, 10), 2)::DOUBLE AS diff,
       o.avg_price, o.avg_area
FROM o LEFT JOIN c ON c.month = o.month
