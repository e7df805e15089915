SELECT date_trunc('year', first_day_exposition)::DATE AS year_start, COUNT(*) AS listings
FROM listings GROUP BY 1
