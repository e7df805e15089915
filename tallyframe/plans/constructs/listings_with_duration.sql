SELECT COUNT(days_exposition) AS closed FROM listings
