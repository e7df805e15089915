WITH priced AS (
    SELECT flat_id, city_id, rooms, year(first_day_exposition)::INT AS year, last_price::DOUBLE / total_area AS unit_price
    FROM (SELECT DISTINCT * FROM listings) JOIN flats USING (flat_id)
    WHERE last_price > 0 AND total_area > 0
),
medians AS (
    SELECT city_id, rooms, year, count(*) AS peers, quantile_cont(unit_price, 0.5) AS peer_median FROM priced GROUP BY ALL
)
SELECT p.*, peers, peer_median, unit_price / peer_median AS price_ratio
FROM priced p JOIN medians m
  ON m.city_id IS NOT DISTINCT FROM p.city_id AND m.rooms IS NOT DISTINCT FROM p.rooms AND m.year = p.year
