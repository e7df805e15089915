SELECT settlement_type, ROUND(AVG(total_area)::DECIMAL(38, 10), 2)::DOUBLE AS avg_area
FROM flats GROUP BY settlement_type
