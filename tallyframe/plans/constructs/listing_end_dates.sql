SELECT flat_id, first_day_exposition,
       first_day_exposition + CAST(FLOOR(days_exposition) AS INTEGER) AS end_date FROM listings
