SELECT COUNT(*) AS flats, SUM(rooms) AS rooms, MAX(total_area) AS max_area FROM flats
