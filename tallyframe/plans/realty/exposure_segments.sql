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
banded AS (
  SELECT *, CASE WHEN days_exposition IS NULL THEN 'Ещё актуально'
                 WHEN days_exposition BETWEEN 1 AND 30 THEN 'До месяца'
                 WHEN days_exposition BETWEEN 31 AND 90 THEN 'До трёх месяцев'
                 WHEN days_exposition BETWEEN 91 AND 180 THEN 'Менее полугода'
                 WHEN days_exposition > 180 THEN 'Более полугода' END AS active
  FROM l WHERE first_day_exposition BETWEEN DATE '2015-01-01' AND DATE '2018-12-31')
SELECT CASE WHEN t.city_id = '6X8I' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END AS name_city,
       b.active, COUNT(*) AS count_ads, AVG(t.total_area) AS avg_area,
       AVG(COALESCE(CASE WHEN t.total_area <> 0 THEN b.last_price::DOUBLE / t.total_area END, 0)) AS avg_price,
       AVG(t.rooms) AS avg_rooms, AVG(t.balcony) AS avg_balcony
FROM trimmed t JOIN banded b ON b.flat_id = t.flat_id
WHERE b.active IS NOT NULL
GROUP BY 1, 2
ORDER BY 1 DESC
