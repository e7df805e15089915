WITH limits AS (SELECT max(first_day_exposition) AS as_of FROM listings),
known AS (
    SELECT CASE WHEN city_id = '6X8I' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END AS name_city,
           floor(days_exposition)::INT AS days, as_of - first_day_exposition AS age
    FROM (SELECT DISTINCT * FROM listings) JOIN flats USING (flat_id), limits
    WHERE days_exposition IS NULL OR days_exposition >= 0
),
lasting AS (SELECT name_city, coalesce(days <= age, false) AS ended, CASE WHEN days <= age THEN days ELSE age END AS day FROM known),
per_day AS (SELECT name_city, day, count(*) AS n, count(*) FILTER (ended) AS closed FROM lasting GROUP BY ALL),
risk AS (
    SELECT *, sum(n) OVER (PARTITION BY name_city ORDER BY day DESC)::BIGINT AS at_risk FROM per_day
)
SELECT name_city, day::INT AS day, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY name_city ORDER BY day) AS still_listed
FROM risk WHERE closed > 0
