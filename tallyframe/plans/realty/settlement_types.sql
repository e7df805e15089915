SELECT settlement_type AS type, COUNT(DISTINCT city_id) AS count_type, COUNT(*) AS count_ann
FROM flats GROUP BY settlement_type
