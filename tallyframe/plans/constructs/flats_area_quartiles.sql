SELECT flat_id, total_area, NTILE(4) OVER (ORDER BY total_area NULLS FIRST, flat_id)::INTEGER AS quartile
FROM flats
