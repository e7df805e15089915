SELECT * FROM listings
WHERE first_day_exposition BETWEEN DATE '2015-01-01' AND DATE '2018-12-31' AND days_exposition BETWEEN 31 AND 90
