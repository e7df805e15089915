SELECT DISTINCT l.*
FROM listings l
WHERE l.flat_id IN (SELECT flat_id FROM flats)
  AND (l.days_exposition IS NULL OR l.days_exposition >= 0)
  AND l.last_price > 0
