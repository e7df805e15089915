SELECT settlement_type, AVG(total_area) AS avg_area FROM flats GROUP BY settlement_type
