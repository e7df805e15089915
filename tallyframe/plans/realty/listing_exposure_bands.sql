WITH l AS (SELECT DISTINCT * FROM listings)
SELECT flat_id, first_day_exposition, days_exposition,
       CASE WHEN days_exposition IS NULL THEN 'Ещё актуально'
            WHEN days_exposition BETWEEN 1 AND 30 THEN 'До месяца'
            WHEN days_exposition BETWEEN 31 AND 90 THEN 'До трёх месяцев'
            WHEN days_exposition BETWEEN 91 AND 180 THEN 'Менее полугода'
            WHEN days_exposition > 180 THEN 'Более полугода' END AS band
FROM l
