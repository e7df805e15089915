SELECT year(first_day_exposition) AS year, month(first_day_exposition) AS month, COUNT(*) AS listings
FROM listings GROUP BY 1, 2
