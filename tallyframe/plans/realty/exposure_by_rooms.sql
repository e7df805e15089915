WITH l AS (SELECT DISTINCT * FROM listings WHERE days_exposition IS NOT NULL)
SELECT f.rooms, COUNT(*) AS closed_listings, quantile_cont(l.days_exposition, 0.5) AS median_days,
       AVG(l.days_exposition) AS avg_days
FROM l JOIN flats f ON f.flat_id = l.flat_id GROUP BY f.rooms
