SELECT t.city, COUNT(*) AS flats FROM flats f LEFT JOIN towns t ON t.city_id = f.city_id
GROUP BY f.city_id, t.city ORDER BY t.city NULLS LAST
