WITH l AS (SELECT DISTINCT * FROM listings),
r AS (
  SELECT t.city, CASE WHEN f.total_area <> 0 THEN l.last_price::DOUBLE / f.total_area END AS ppm
  FROM l JOIN flats f ON f.flat_id = l.flat_id LEFT JOIN towns t ON t.city_id = f.city_id),
q AS (
  SELECT city, COUNT(*) AS priced_listings,
         quantile_cont(ppm, 0.25) AS q1_price, quantile_cont(ppm, 0.5) AS median_price,
         quantile_cont(ppm, 0.75) AS q3_price
  FROM r WHERE ppm IS NOT NULL GROUP BY city)
SELECT city, priced_listings, q1_price, median_price, q3_price, q3_price - q1_price AS iqr_price FROM q
