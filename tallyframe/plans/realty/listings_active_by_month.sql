WITH l AS (SELECT DISTINCT * FROM listings),
e AS (SELECT first_day_exposition AS s,
             first_day_exposition + CAST(FLOOR(days_exposition) AS INTEGER) AS e FROM l),
months AS (
  SELECT UNNEST(generate_series(date_trunc('month', MIN(first_day_exposition)),
                                date_trunc('month', MAX(first_day_exposition)), INTERVAL 1 MONTH))::DATE AS m
  FROM l),
grid AS (SELECT m, last_day(m) AS d FROM months)
SELECT g.d AS month_end,
       (SELECT COUNT(*) FROM e WHERE e.s <= g.d AND (e.e IS NULL OR g.d < e.e)) AS open_listings,
       (SELECT COUNT(*) FROM e WHERE date_trunc('month', e.s) = g.m) AS opened,
       (SELECT COUNT(*) FROM e WHERE date_trunc('month', e.e) = g.m) AS closed
FROM grid g
