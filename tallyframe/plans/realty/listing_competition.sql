WITH offers AS (
    SELECT DISTINCT l.flat_id, f.city_id, f.rooms, CAST(l.last_price AS DOUBLE) / f.total_area AS unit_price,
           l.first_day_exposition - DATE '1970-01-01' AS start,
           l.first_day_exposition - DATE '1970-01-01' + CAST(coalesce(floor(l.days_exposition), 1e8) AS BIGINT) - 1 AS stop
    FROM listings l JOIN flats f USING (flat_id) WHERE l.last_price > 0 AND f.total_area > 0)
SELECT a.flat_id, count(b.flat_id) AS rivals, count(b.flat_id) FILTER (b.unit_price < a.unit_price) AS cheaper
FROM offers a LEFT JOIN offers b ON a.flat_id <> b.flat_id AND a.city_id IS NOT DISTINCT FROM b.city_id
    AND a.rooms IS NOT DISTINCT FROM b.rooms AND b.start <= a.stop AND b.stop >= a.start
    AND a.start <= a.stop AND b.start <= b.stop
GROUP BY a.flat_id
