SELECT * FROM flats
WHERE total_area < (SELECT percentile_disc(0.99) WITHIN GROUP (ORDER BY total_area) FROM flats)
