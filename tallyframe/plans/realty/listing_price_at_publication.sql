WITH priced AS (
    SELECT DISTINCT l.flat_id, f.city_id, l.first_day_exposition, CAST(l.last_price AS DOUBLE) / f.total_area AS unit_price
    FROM listings l JOIN flats f USING (flat_id) WHERE l.last_price > 0 AND f.total_area > 0),
medians AS (
    SELECT city_id, CAST(date_trunc('month', first_day_exposition) AS DATE) AS month, quantile_cont(unit_price, 0.5) AS median
    FROM priced GROUP BY 1, 2),
known AS (SELECT city_id, month, lag(month) OVER w AS known_month, lag(median) OVER w AS known_median
          FROM medians WINDOW w AS (PARTITION BY city_id ORDER BY month))
SELECT p.flat_id, p.city_id, p.first_day_exposition, p.unit_price, k.known_month, k.known_median,
       p.unit_price / k.known_median AS price_ratio
FROM priced p JOIN known k ON p.city_id IS NOT DISTINCT FROM k.city_id
    AND k.month = CAST(date_trunc('month', p.first_day_exposition) AS DATE)
