WITH l AS (SELECT DISTINCT * FROM listings)
SELECT MIN(days_exposition) AS min_days, MAX(days_exposition) AS max_days,
       ROUND(AVG(days_exposition)::DECIMAL(38, 10), 2)::DOUBLE AS avg_days,
       quantile_cont(days_exposition, 0.5) AS mediana
FROM l
