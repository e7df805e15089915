SELECT ROUND((100.0 * COUNT(*) FILTER (WHERE city_id = '6X8I') / NULLIF(COUNT(*), 0))::DECIMAL(38, 10), 2)::DOUBLE AS metro_pct
FROM flats
