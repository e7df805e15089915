SELECT settlement_type, percentile_disc(0.5) WITHIN GROUP (ORDER BY rooms)::INTEGER AS median_rooms
FROM flats GROUP BY settlement_type HAVING COUNT(rooms) > 0
