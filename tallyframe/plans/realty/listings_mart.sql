WITH b AS (
  SELECT percentile_disc(0.99) WITHIN GROUP (ORDER BY total_area) AS a99,
         percentile_disc(0.99) WITHIN GROUP (ORDER BY rooms) AS r99,
         percentile_disc(0.99) WITHIN GROUP (ORDER BY balcony) AS b99,
         percentile_disc(0.99) WITHIN GROUP (ORDER BY ceiling_height) AS c99,
         percentile_disc(0.01) WITHIN GROUP (ORDER BY ceiling_height) AS c01
  FROM flats)
SELECT l.*, f.city_id, t.city,
       CASE WHEN f.flat_id IS NOT NULL THEN CASE WHEN f.city_id = '6X8I' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END END AS name_city,
       f.settlement_type, f.total_area, f.rooms, f.balcony, f.ceiling_height,
       CASE WHEN days_exposition IS NULL THEN 'Ещё актуально'
            WHEN days_exposition BETWEEN 1 AND 30 THEN 'До месяца'
            WHEN days_exposition BETWEEN 31 AND 90 THEN 'До трёх месяцев'
            WHEN days_exposition BETWEEN 91 AND 180 THEN 'Менее полугода'
            WHEN days_exposition > 180 THEN 'Более полугода' END AS active,
       first_day_exposition + CAST(trunc(days_exposition) AS INTEGER) AS end_date,
       CAST(last_price AS DOUBLE) / nullif(f.total_area, 0) AS price_per_metr,
       coalesce(f.total_area < b.a99 AND f.rooms < b.r99 AND f.balcony < b.b99
                AND f.ceiling_height < b.c99 AND f.ceiling_height > b.c01, false) AS trimmed
FROM (SELECT DISTINCT * FROM listings) l CROSS JOIN b LEFT JOIN flats f USING (flat_id) LEFT JOIN towns t USING (city_id)
