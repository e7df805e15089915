SELECT MIN(first_day_exposition) AS min_date, MAX(first_day_exposition) AS max_date FROM listings
