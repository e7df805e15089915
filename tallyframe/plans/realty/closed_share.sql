WITH l AS (SELECT DISTINCT * FROM listings)
SELECT ROUND((100.0 * COUNT(days_exposition) / NULLIF(COUNT(*), 0))::DECIMAL(38, 10), 2)::DOUBLE AS closed_pct FROM l
