SELECT * FROM listings WHERE flat_id IN (SELECT flat_id FROM flats WHERE city_id = '6X8I')
