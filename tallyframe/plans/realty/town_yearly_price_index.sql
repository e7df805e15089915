WITH l AS (SELECT DISTINCT * FROM listings),
r AS (
  SELECT tw.city, year(l.first_day_exposition) AS year, l.days_exposition,
         CASE WHEN f.total_area > 0 THEN l.last_price::DOUBLE / f.total_area END AS ppm
  FROM l JOIN flats f ON f.flat_id = l.flat_id LEFT JOIN towns tw ON tw.city_id = f.city_id)
SELECT city, year::INTEGER AS year, COUNT(*) AS listings, quantile_cont(ppm, 0.5) AS median_price,
       AVG(days_exposition) AS avg_days
FROM r GROUP BY city, year
