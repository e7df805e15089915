SELECT MIN(first_day_exposition) AS first_day, MAX(first_day_exposition) AS last_day,
       MIN(last_price) AS min_price, MAX(last_price) AS max_price FROM listings
