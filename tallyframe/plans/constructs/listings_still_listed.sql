SELECT * FROM listings WHERE days_exposition IS NULL AND last_price IS NOT NULL
