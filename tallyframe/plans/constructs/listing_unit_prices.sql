SELECT l.flat_id,
       CASE WHEN f.total_area <> 0 THEN l.last_price::DOUBLE / f.total_area END AS unit_price,
       l.days_exposition * 100 AS days_x100
FROM listings l JOIN flats f ON f.flat_id = l.flat_id
