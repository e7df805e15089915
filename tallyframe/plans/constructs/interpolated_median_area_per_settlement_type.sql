SELECT settlement_type, quantile_cont(total_area, 0.5) AS median_area
FROM flats GROUP BY settlement_type HAVING COUNT(total_area) > 0
