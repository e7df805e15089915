SELECT * FROM flats WHERE city_id = '6X8I' AND rooms >= 2 AND balcony > 0
